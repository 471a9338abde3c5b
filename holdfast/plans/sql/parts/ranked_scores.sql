-- For each `grp` of `scores`: class sizes, and twice the pairs that are ordered rightly, from mid-ranks.
SELECT grp, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
       sum(actual * double_rank) - positives * (positives + 1) AS half_wins
FROM (
    SELECT grp, actual,
           2 * rank() OVER (PARTITION BY grp ORDER BY probability) - 1
             + count(*) OVER (PARTITION BY grp, probability) AS double_rank
    FROM scores
)
GROUP BY grp
