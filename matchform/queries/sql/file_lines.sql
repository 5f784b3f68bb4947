SELECT file_id, line_no,
       [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_id,
               [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(file_bytes), '..')]
                   AS latin1,
               regexp_split_to_array(coalesce(array_to_string(latin1, ''), ''), '\r?\n') AS lines
        FROM result_files
    )
)
