-- Article rows (exact type match) with id and raw date text.
SELECT CAST(id AS VARCHAR) AS id, CAST(publication_date AS VARCHAR) AS publication_date
FROM publications WHERE publication_type = 'article'
