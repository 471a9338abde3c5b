-- The test of `category` against `label` for each `grp` of `pairs`, cell by cell.
WITH used AS (FROM pairs WHERE category IS NOT NULL AND label IS NOT NULL),
line_totals AS (SELECT grp, category, count(*) AS line_total FROM used GROUP BY ALL),
label_totals AS (SELECT grp, label, count(*) AS label_total FROM used GROUP BY ALL),
sizes AS (
    SELECT grp, count(*) AS row_count, (count(DISTINCT category) - 1) * (count(DISTINCT label) - 1) AS dof
    FROM used GROUP BY grp
),
cells AS (
    SELECT grp, row_count, dof, line_total * label_total / row_count AS expected,
           greatest(abs(coalesce(observed, 0) - expected) - if(dof = 1, 0.5, 0), 0) AS distance
    FROM sizes JOIN line_totals USING (grp) JOIN label_totals USING (grp)
    LEFT JOIN (SELECT grp, category, label, count(*) AS observed FROM used GROUP BY ALL) USING (grp, category, label)
),
tests AS (
    SELECT grp, row_count, dof, if(dof = 0, 0, sum(distance * distance / expected)) AS x
    FROM cells GROUP BY grp, row_count, dof
)
SELECT grp, row_count, dof, round(x, 6) AS chi_square,
       -- One minus the power series of the lower incomplete gamma function.
       CASE WHEN x = 0 THEN 1 ELSE abs(round(1 - list_sum([
           exp((dof / 2 + k) * ln(x / 2) - x / 2 - lgamma(dof / 2 + k + 1)) FOR k IN range((x + 200)::BIGINT)
       ]), 6)) END AS p_value
FROM tests
