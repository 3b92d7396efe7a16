-- Ids in more than one publication row, and whether all copies are identical.
SELECT id, count(*) AS n_rows, count(DISTINCT publication_date) AS n_dates,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       count(DISTINCT (id, publication_date, publication_type, title, venue, authors, meta, updated_at)) = 1 AS identical
FROM publications GROUP BY id HAVING count(*) > 1
