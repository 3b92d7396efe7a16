-- Raw cited ids holding at least 1% of all citation rows, with their row counts.
SELECT cited_id, count(*) AS n_rows FROM citations WHERE cited_id IS NOT NULL
GROUP BY cited_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM citations)
