WITH a AS (SELECT request_id, regexp_replace(reply, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s FROM sql_requests),
b AS (SELECT request_id, regexp_replace(s, '(?m)^```sql|```$', '', 'g') AS s FROM a),
c AS (SELECT request_id, regexp_replace(s, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sql FROM b),
d AS (SELECT request_id, sql, upper(sql) AS u FROM c),
e AS (SELECT request_id, sql, u,
             CASE WHEN sql IS NOT NULL THEN starts_with(regexp_replace(u, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'SELECT')
               AND NOT (contains(u, 'DELETE') OR contains(u, 'DROP') OR contains(u, 'UPDATE') OR contains(u, 'INSERT')
                        OR contains(u, 'ALTER') OR contains(u, 'TRUNCATE')) END AS is_safe
      FROM d)
SELECT request_id,
       CASE WHEN sql IS NOT NULL THEN is_safe
         AND NOT (contains(u, 'REFLECT') OR contains(u, 'JAVA_METHOD') OR contains(u, 'IDENTIFIER') OR contains(u, 'TRANSFORM'))
         AND NOT regexp_matches(sql, '(?i)(parquet|csv|json|orc|text|avro|binaryfile|delta)\.`')
         AND NOT regexp_matches(sql, '(?s);.*[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
       END AS is_runnable
FROM e
