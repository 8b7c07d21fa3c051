SELECT job_id, epoch,
       array_to_string([regexp_replace(w, '^(flav|hum|lab)our$', '\1or') FOR w IN words], ' ')
           AS us_text,
       CAST(len([w FOR w IN words IF w IN ('flavour', 'humour', 'labour')]) AS INTEGER)
           AS changed_count
FROM (SELECT job_id, epoch, string_split(description, ' ') AS words FROM job_snapshots)
WHERE words IS NOT NULL
