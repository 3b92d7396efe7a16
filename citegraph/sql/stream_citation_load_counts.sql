-- Citation rows, null references and blank references per UTC load day.
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, count(*) AS n_rows,
       count(*) FILTER (WHERE pub_id IS NULL OR cited_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE cited_id = '' OR cited_id <> trim(cited_id, E' \t\n\r\x0B\f')) AS blank_refs
FROM citations GROUP BY 1
