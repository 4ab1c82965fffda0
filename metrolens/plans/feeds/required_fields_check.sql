SELECT topic AS feed,
       array_to_string(list_filter(required, lambda name: NOT list_contains(json_keys(doc), name)), ', ')
       AS absent_fields,
       count(*) AS records, count(DISTINCT device) AS devices, min(seq) AS first_seq
FROM device_records
WHERE NOT list_has_all(json_keys(doc), required)
GROUP BY ALL
