SELECT modality, count(*) AS instance_count, count(names[1]) AS with_patient_name,
       count(names[2]) AS with_referrer, count(names[3]) AS with_operator,
       count(names[4]) AS with_patient_id, count(names[5]) AS with_accession,
       count(*) FILTER (list_bool_or([
           contains(upper(t), upper(family)) OR contains(upper(t), upper(names[4])) FOR t IN texts
       ])) AS free_text_leaks
FROM (
    SELECT modality,
           [nullif(trim(n, ' '), '') FOR n IN json_extract_string(body, [
               '/00100010/Value/0/Alphabetic', '/00080090/Value/0/Alphabetic', '/00081070/Value/0/Alphabetic',
               '/00100020/Value/0', '/00080050/Value/0'
           ])] AS names,
           nullif(trim(split_part(names[1], '^', 1), ' '), '') AS family,
           json_extract_string(body, ['/00181030/Value/0', '/00081030/Value/0', '/0008103E/Value/0']) AS texts
    FROM instances LEFT JOIN payloads USING (payload_id)
)
GROUP BY ALL
