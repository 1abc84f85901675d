"""The adjacency text grammar ``id:n1,n2,...:rank`` as JVM-side Column expressions.

Grammar of one line (fields after the third are ignored, no white space is trimmed):

* field 1, the id: one or more ASCII digits whose value fits a signed 64-bit integer;
  leading zeros are allowed, so ``01`` is ``1``;
* field 2, the out-neighbours: comma-separated ids of the same form; empty items (a
  trailing or doubled comma) are skipped, repeats are kept in order, empty means none;
* field 3, the rank: a finite decimal number, optionally signed, with an optional fraction
  and an optional ``e``/``E`` exponent.

The first failing check names the error: ``fields`` (fewer than three fields), ``id``,
``neighbor`` or ``rank``. Everything is built from ``split``, ``filter``, ``forall``,
``transform`` and ``try_cast`` so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _is_id(text: Column) -> Column:
    return text.rlike(DIGITS) & text.try_cast("bigint").isNotNull()


def parse_columns(line: Column) -> dict[str, Column]:
    """Columns ``id``, ``neighbors``, ``rank`` and ``error`` parsed from ``line``."""
    fields = F.split(line, ":", -1)
    f_id = F.get(fields, 0)
    f_nb = F.get(fields, 1)
    f_rank = F.get(fields, 2)
    items = F.filter(F.split(f_nb, ",", -1), lambda x: x != F.lit(""))
    rank_val = f_rank.try_cast("double")
    error = (
        F.when(F.size(fields) < 3, F.lit("fields"))
        .when(~_is_id(f_id), F.lit("id"))
        .when(~F.forall(items, _is_id), F.lit("neighbor"))
        .when(
            ~(f_rank.rlike(DECIMAL) & rank_val.isNotNull() & ~F.isnan(rank_val)
              & (F.abs(rank_val) != F.lit(float("inf")))),
            F.lit("rank"),
        )
    )
    ok = error.isNull()
    return {
        "id": F.when(ok, f_id.try_cast("bigint")),
        "neighbors": F.when(ok, F.transform(items, lambda x: x.try_cast("bigint"))),
        "rank": F.when(ok, rank_val),
        "error": error,
    }


def parse_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """One row per input line: ``keep`` columns, ``id, neighbors, rank, error``."""
    cols = parse_columns(F.col(line_col))
    present = [c for c in keep if c in df.columns]
    return df.select(
        *present,
        cols["id"].alias("id"),
        cols["neighbors"].alias("neighbors"),
        cols["rank"].alias("rank"),
        cols["error"].alias("error"),
    )


def double_text(x: Column) -> Column:
    """Text of a double that parses back to exactly the same double (shortest form)."""
    return x.cast("string")


def format_line(id_col: Column, neighbors: Column, rank: Column) -> Column:
    """``id:n1,n2:rank`` with plain decimal ids; an empty list gives ``id::rank``."""
    nb = F.array_join(F.transform(F.coalesce(neighbors, F.array().cast("array<bigint>")),
                                  lambda x: x.cast("string")), ",")
    return F.concat(id_col.cast("string"), F.lit(":"), nb, F.lit(":"), double_text(rank))
