-- One edge per listed neighbour of each kept record (DuckDB).
WITH f AS (SELECT file, line_no, string_split(line, ':') AS fl FROM adjacency_lines),
g AS (SELECT file, line_no, fl, len(fl) AS nf, fl[1] AS f1, fl[2] AS f2, fl[3] AS f3,
             list_filter(string_split(fl[2], ','), lambda x: x <> '') AS items FROM f),
c AS (SELECT *, (regexp_full_match(f1, '[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL) AS id_ok,
             list_bool_and(list_transform(items, lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS nb_ok,
             (regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f3 AS DOUBLE))) AS rank_ok FROM g),
r AS (SELECT file, line_no, items, f1, f3, CASE WHEN nf < 3 THEN 'fields' WHEN NOT id_ok THEN 'id' WHEN NOT COALESCE(nb_ok, true) THEN 'neighbor' WHEN NOT COALESCE(rank_ok, false) THEN 'rank' END AS error FROM c)
, ok AS (SELECT CAST(f1 AS BIGINT) AS id, list_transform(items, lambda x: CAST(x AS BIGINT)) AS neighbors, CAST(f3 AS DOUBLE) AS rank FROM r WHERE error IS NULL),
best AS (SELECT id, max({'rank': rank, 'neighbors': neighbors}) AS b FROM ok GROUP BY id)
SELECT id AS src, unnest(b.neighbors) AS dst FROM best
