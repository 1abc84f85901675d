"""The characteristic sentences of license texts and headers, which need not name the license.

Each entry has a label, a word that any text with the sentence must hold, and the sentence as a
regular expression over lower-case words with single spaces between them. A double quote stands
for a typographic quotation mark, which counts as part of the word beside it.

The BSD family shares its opening, so its members are told apart by the clause that follows
before the disclaimer. The expression then spans both, and covers the shorter one of ``bsd``.
"""

from __future__ import annotations

_BSD = "redistribution and use in source and binary forms"
_ON = "(?:(?! this software is provided).){0,3000}?"
_ENDORSE = "be used to endorse or promote products derived from this software"
#: How a header leads up to the name; without it, the shorter name would count as a find of its own.
_BY = "(?:(?:(?:[a-z]+ )?under|subject to|governed by|in accordance with|see) (?:the )?(?:terms (?:and conditions )?of (?:the )?)?)?"
_FSF = "(?: as)? published by the free software foundation(?: either)?"
_CREDIT = "you must give appropriate credit provide a link to the license and indicate if changes were made"
_NO_TRADE = "you may not use the material for commercial purposes"
_ALIKE = "if you remix transform or build upon the material you must distribute your contributions under the same license as the original"
_NO_CHANGE = "if you remix transform or build upon the material you may not distribute the modified material"
_THEN = ".{0,400}? "
#: Openings of licenses that follow a copyright line with its "all rights reserved".
_OPEN = f"{_BSD}|permission is hereby granted|permission to use copy|permission is granted|licensed under|use of this source code is governed by|this (?:program|library|software|file) is (?:free|licensed|distributed|made available)"

TEXTS = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and(?: its)? associated documentation"),
    ("mit", "substantial", "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software"),
    ("mit", "merchantability", "the software is provided \"as is\" without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and non ?infringement in no event shall the authors or copyright holders be liable"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("hpnd", "hereby", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose(?: and without fee| is hereby granted without fee)"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd-4-clause", "redistribution", f"{_BSD}{_ON} all advertising materials mentioning features or use of this software{_ON} may (?:not )?{_ENDORSE}"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-1.1", "redistribution", f"{_BSD}{_ON} the end user documentation included with the redistribution if any must include the following acknowledge?ment"),
    ("apache-1.1", "endorse", f"the names \"apache\" and \"apache software foundation\" must not {_ENDORSE}"),
    ("apache-1.1", "apache", "products derived from this software may not be called \"apache\""),
    ("bsd-3-clause", "redistribution", f"{_BSD}{_ON} may (?:not )?{_ENDORSE}"),
    ("bsd-3-clause", "endorse", f"neither the names? (?:[^ ]+ ){{1,30}}?may {_ENDORSE}"),
    ("bsd-2-clause", "redistribution", f"{_BSD}{_ON} provided with the distribution this software is provided"),
    ("bsd", "redistribution", _BSD),
    ("bsd", "governed", "use of this source code is governed by a bsd style licen[sc]e"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", "alter", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("zlib", "implied", "this software is provided \"as is\" without any express or implied warranty in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("bsl-1", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsl-1", "executable", "unless such copies or derivative works are solely in the form of machine executable object code generated by a source language processor"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "compile", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary"),
    ("wtfpl", "fuck", "do what the fuck you want to"),
    ("apache-2", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable(?: except as stated in this section)? (?:copyright|patent) license"),
    ("apache-2", "apache", "(?:the )?asf licenses this file to you under the apache license version 2 0"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-2", "apache", "apache license version 2 0"),
    ("gpl-3", "gnu", f"{_BY}gnu general public license{_FSF} version 3"),
    ("gpl-3", "gnu", f"{_BY}version 3 of the gnu general public license"),
    ("gpl-3", "gnu", f"{_BY}gnu general public license version 3"),
    ("gpl-3", "gnu", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl-2", "gnu", f"{_BY}gnu general public license{_FSF} version 2"),
    ("gpl-2", "gnu", f"{_BY}version 2 of the gnu general public license"),
    ("gpl-2", "gnu", f"{_BY}gnu general public license version 2"),
    ("gpl-2", "gnu", "by contrast the gnu general public license is intended to guarantee your freedom to share and change free software to make sure the software is free for all its users"),
    ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl", "gnu", f"{_BY}gnu general public license{_FSF}"),
    ("lgpl-3", "gnu", f"{_BY}gnu lesser general public license{_FSF} version 3"),
    ("lgpl-3", "gnu", f"{_BY}version 3 of the gnu lesser general public license"),
    ("lgpl-3", "gnu", f"{_BY}gnu lesser general public license version 3"),
    ("lgpl-3", "gnu", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("lgpl-2.1", "gnu", f"{_BY}gnu lesser general public license{_FSF} version 2 1"),
    ("lgpl-2.1", "gnu", f"{_BY}version 2 1 of the gnu lesser general public license"),
    ("lgpl-2.1", "gnu", f"{_BY}gnu lesser general public license version 2 1"),
    ("lgpl-2.1", "lesser", "this license the lesser general public license applies to some specially designated software packages typically libraries"),
    ("lgpl-2", "gnu", f"{_BY}gnu library general public license{_FSF} version 2"),
    ("lgpl-2", "gnu", f"{_BY}gnu library general public license version 2"),
    ("agpl-3", "affero", f"{_BY}gnu affero general public license{_FSF} version 3"),
    ("agpl-3", "affero", f"{_BY}version 3 of the gnu affero general public license"),
    ("agpl-3", "affero", f"{_BY}gnu affero general public license version 3"),
    ("agpl-3", "affero", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "remotely", "your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("gfdl", "gnu", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gfdl", "textbook", "the purpose of this license is to make a manual textbook or other functional and useful document \"free\" in the sense of freedom"),
    ("mpl-2", "mozilla", "this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0"),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("mpl-2", "exhibit", "source code form to which the initial contributor has attached the notice in exhibit a"),
    ("mpl-2", "mozilla", "mozilla public license version 2 0"),
    ("mpl", "mozilla", "the contents of this file are subject to the mozilla public license"),
    ("epl-2", "eclipse", "made available under the terms of the eclipse public license v?(?:ersion )?2 0"),
    ("epl-2", "secondary", "secondary license\" means either the gnu general public license version 2 0 or any later versions"),
    ("epl", "eclipse", "the accompanying program is provided under the terms of this eclipse public license"),
    ("cpl", "accompanying", "the accompanying program is provided under the terms of this common public license"),
    ("eupl", "licence", "this european union public licence the \"eupl\" applies to the work"),
    ("eupl", "eupl", "licensed under the eupl"),
    ("cddl", "subject", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("cddl", "modifications", "covered software\" means a the original software or b modifications or c the combination of files containing original software with files containing modifications"),
    ("artistic-2", "establishes", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("artistic", "semblance", "the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("artistic", "perl", "under the same terms as perl(?: itself)?"),
    ("python", "python", "this license agreement is between the python software foundation \"?psf\"? and the individual or organization"),
    ("python", "psf", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("ofl-1.1", "font", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("ofl-1.1", "font", "the goals of the open font license \"ofl\" are to stimulate worldwide development of collaborative font projects"),
    ("odbl", "database", "license agreement intended to allow users to freely share modify and use this database while maintaining this same freedom for others"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("cc0", "waiving", "has dedicated the work to the public domain by waiving all of (?:his or her|their) rights to the work worldwide under copyright law"),
    ("cc0", "waived", "has waived all copyright and related or neighboring rights to"),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc-nd", "remix", f"{_CREDIT}{_THEN}{_NO_TRADE}{_THEN}{_NO_CHANGE}"),
    ("cc-by-nc-sa", "remix", f"{_CREDIT}{_THEN}{_NO_TRADE}{_THEN}{_ALIKE}"),
    ("cc-by-nc", "credit", f"{_CREDIT}{_THEN}{_NO_TRADE}"),
    ("cc-by-nd", "remix", f"{_CREDIT}{_THEN}{_NO_CHANGE}"),
    ("cc-by-sa", "remix", f"{_CREDIT}{_THEN}{_ALIKE}"),
    ("cc-by", "credit", _CREDIT),
    ("proprietary", "reserved", f"all rights reserved(?! (?:[^ ]+ ){{0,40}}?(?:{_OPEN}) )"),
    ("proprietary", "proprietary", "(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "unauthorized", "unauthorized (?:copying|reproduction|distribution|use)(?: or distribution)? of this (?:file|software|document|material)(?: via any medium)? is (?:strictly )?prohibited"),
    ("proprietary", "reproduced", "no part of this (?:publication|book|work|document|site|website) may be reproduced"),
]

#: Short names that carry a version and so stand for a license without further words.
SHORT_NAMES = [
    ("agpl-3", "agpl agplv3 agpl3", "(?:gnu )?agpl(?: ?v(?:ersion)?)? ?3"),
    ("lgpl-3", "lgpl lgplv3 lgpl3", "(?:gnu )?lgpl(?: ?v(?:ersion)?)? ?3"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", "(?:gnu )?lgpl(?: ?v(?:ersion)?)? ?2 1"),
    ("gpl-3", "gpl gplv3 gpl3", "(?:gnu )?gpl(?: ?v(?:ersion)?)? ?3"),
    ("gpl-2", "gpl gplv2 gpl2", "(?:gnu )?gpl(?: ?v(?:ersion)?)? ?2"),
    ("mpl-2", "mpl mplv2 mpl2", "mpl(?: ?v(?:ersion)?)? ?2(?: 0)?"),
]
