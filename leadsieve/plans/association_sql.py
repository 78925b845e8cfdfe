"""DuckDB reference SQL for the order chi-square matrix. Phi-K needs numerical integration and has no SQL version."""

from leadsieve.plans.inputs_sql import PREPARED_ORDERS

ORDER_CHI2 = f"""
    WITH numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS line, COLUMNS(* EXCLUDE (id, purpose))::DOUBLE FROM ({PREPARED_ORDERS})
    ), cells AS (
        FROM numbered UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (line))))
    ), binned AS (
        SELECT line, name, min(value) OVER (PARTITION BY name) AS low, max(value) OVER (PARTITION BY name) AS high,
               CASE WHEN low = high THEN 0 ELSE least(9, floor(10 * (value - low) / (high - low))) END AS bin
        FROM cells WHERE value IS NOT NULL
    ), observed AS (
        SELECT a.name AS column_a, b.name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n
        FROM binned AS a JOIN binned AS b ON a.line = b.line AND a.name < b.name GROUP BY ALL
    ), grid AS (
        SELECT *, total_a * total_b / pair_rows AS expected
        FROM (SELECT column_a, column_b, sum(n) AS pair_rows FROM observed GROUP BY ALL)
        JOIN (SELECT column_a, column_b, bin_a, sum(n) AS total_a FROM observed GROUP BY ALL) USING (column_a, column_b)
        JOIN (SELECT column_a, column_b, bin_b, sum(n) AS total_b FROM observed GROUP BY ALL) USING (column_a, column_b)
        LEFT JOIN observed USING (column_a, column_b, bin_a, bin_b)
    ), names AS (SELECT DISTINCT name FROM cells),
    pairs AS (SELECT a.name AS column_a, b.name AS column_b FROM names AS a JOIN names AS b ON a.name < b.name)
    SELECT column_a, column_b, coalesce(max(pair_rows), 0)::BIGINT AS pair_rows,
           count(DISTINCT bin_a)::INT AS bins_a, count(DISTINCT bin_b)::INT AS bins_b,
           CASE WHEN least(bins_a, bins_b) > 1 THEN sum(pow(coalesce(n, 0) - expected, 2) / expected) END AS chi2
    FROM pairs LEFT JOIN grid USING (column_a, column_b) GROUP BY column_a, column_b"""
