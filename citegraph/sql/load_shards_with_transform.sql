-- Article rows of both extracts, id and date as text.
SELECT CAST(id AS VARCHAR) AS id, CAST(publication_date AS VARCHAR) AS publication_date FROM publications WHERE publication_type = 'article'
UNION ALL
SELECT CAST(id AS VARCHAR), CAST(publication_date AS VARCHAR) FROM legacy_publications WHERE publication_type = 'article'
