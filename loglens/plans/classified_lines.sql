-- Classified events of log_lines, as reference SQL (DuckDB) for the Spark jobs.
-- Written independently of the Spark code: one row per non-empty line with its
-- format, parse result, time, addresses, effective status and classification.
-- Queries append a SELECT over the CTE `events` (and `parsed_lines`).
WITH src AS (
    SELECT source_file, line_no, line FROM log_lines WHERE length(line) > 0
),
tagged AS (
    SELECT *,
        CASE
            WHEN starts_with(line, '{') THEN 'json'
            WHEN regexp_matches(line, '^[0-9]{4}/') THEN 'nginx'
            WHEN starts_with(line, '<')
                 OR substr(line, 1, 3) IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun',
                                           'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec') THEN 'syslog'
            WHEN regexp_matches(line, '^[0-9]') THEN 'apache'
            ELSE 'unknown'
        END AS format
    FROM src
),
apache_groups AS (
    SELECT source_file, line_no, line, format,
        regexp_matches(line, '(?s)^([^ ]{1,45}) +-? *-? *\[([^\]]{0,63})\] *"') AS accepted,
        regexp_extract(line, '(?s)^([^ ]{1,45}) +-? *-? *\[([^\]]{0,63})\] *"([^ ]*) *([^ "]*) *(?:HTTP/([^"]*))?[^"]*"? *(\d*) *([^ ]*) *(?:"([^"]*)"?)? *(?:"([^"]*))?',
                       ['ip', 'time', 'method', 'url', 'version', 'status', 'size', 'referer', 'agent']) AS g
    FROM tagged WHERE format = 'apache'
),
apache AS (
    SELECT source_file, line_no, line, format, accepted,
        CASE WHEN accepted THEN g.ip END AS ip,
        CASE WHEN accepted THEN g.method END AS method,
        CASE WHEN accepted THEN g.url END AS url,
        CASE WHEN accepted THEN g.version END AS http_version,
        CASE WHEN accepted THEN coalesce(try_cast(nullif(g.status, '') AS INTEGER), 0) END AS status_code,
        CASE WHEN accepted THEN coalesce(try_cast(nullif(regexp_extract(g.size, '^(\d+)', 1), '') AS BIGINT), 0) END AS response_size,
        CASE WHEN accepted THEN g.referer END AS referer,
        CASE WHEN accepted THEN g.agent END AS user_agent,
        regexp_extract(g.time, '^(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{1,2}):(\d{1,2}):(\d{1,2})',
                       ['d', 'mon', 'y', 'h', 'mi', 's']) AS t
    FROM apache_groups
),
apache_typed AS (
    SELECT * EXCLUDE (t),
        CASE WHEN accepted AND t.y <> '' AND TRY_CAST(t.h AS INT) < 24 AND TRY_CAST(t.mi AS INT) < 60
                  AND TRY_CAST(t.s AS INT) < 60
                  AND list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], t.mon) IS NOT NULL
             THEN try(make_timestamp(TRY_CAST(t.y AS BIGINT),
                                     list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], t.mon),
                                     TRY_CAST(t.d AS BIGINT), TRY_CAST(t.h AS BIGINT), TRY_CAST(t.mi AS BIGINT),
                                     TRY_CAST(t.s AS DOUBLE)))
        END AS ts
    FROM apache
),
json_raw AS (
    SELECT source_file, line_no, line, format,
        regexp_extract(line, '(?s)"timestamp":\s*("[^"]*"|[^",}\s](?:[^,}]*[^,}\s])?)?', 1) AS r_ts,
        regexp_extract(line, '(?s)"level":\s*("[^"]*"|[^",}\s](?:[^,}]*[^,}\s])?)?', 1) AS r_level,
        regexp_extract(line, '(?s)"service":\s*("[^"]*"|[^",}\s](?:[^,}]*[^,}\s])?)?', 1) AS r_service,
        regexp_extract(line, '(?s)"message":\s*("[^"]*"|[^",}\s](?:[^,}]*[^,}\s])?)?', 1) AS r_message,
        regexp_extract(line, '(?s)"metadata".*?"ip":\s*("[^"]*"|[^",}\s](?:[^,}]*[^,}\s])?)?', 1) AS r_ip,
        regexp_extract(line, '(?s)"metadata".*?"user_id":\s*("[^"]*"|[^",}\s](?:[^,}]*[^,}\s])?)?', 1) AS r_uid
    FROM tagged WHERE format = 'json'
),
json_values AS (
    SELECT source_file, line_no, line, format,
        CASE WHEN starts_with(r_ts, '"') THEN substr(r_ts, 2, length(r_ts) - 2) WHEN r_ts <> '' THEN r_ts END AS v_ts,
        CASE WHEN starts_with(r_level, '"') THEN substr(r_level, 2, length(r_level) - 2) WHEN r_level <> '' THEN r_level END AS v_level,
        CASE WHEN starts_with(r_service, '"') THEN substr(r_service, 2, length(r_service) - 2) WHEN r_service <> '' THEN r_service END AS v_service,
        CASE WHEN starts_with(r_message, '"') THEN substr(r_message, 2, length(r_message) - 2) WHEN r_message <> '' THEN r_message END AS v_message,
        CASE WHEN starts_with(r_ip, '"') THEN substr(r_ip, 2, length(r_ip) - 2) WHEN r_ip <> '' THEN r_ip END AS v_ip,
        CASE WHEN starts_with(r_uid, '"') THEN substr(r_uid, 2, length(r_uid) - 2) WHEN r_uid <> '' THEN r_uid END AS v_uid
    FROM json_raw
),
json_typed AS (
    SELECT source_file, line_no, line, format,
        CASE v_level WHEN 'DEBUG' THEN 0 WHEN 'INFO' THEN 1 WHEN 'WARN' THEN 2 WHEN 'WARNING' THEN 2
                     WHEN 'ERROR' THEN 3 WHEN 'CRITICAL' THEN 4 WHEN 'FATAL' THEN 4 ELSE 0 END AS level,
        coalesce(v_service, '') AS service,
        coalesce(v_message, '') AS message,
        nullif(v_ip, '') AS ip,
        coalesce(try_cast(nullif(regexp_extract(v_uid, '^(\d+)', 1), '') AS INTEGER), 0) AS user_id,
        regexp_extract(v_ts, '^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})',
                       ['y', 'mo', 'd', 'h', 'mi', 's']) AS t
    FROM json_values
),
json_done AS (
    SELECT * EXCLUDE (t),
        CASE WHEN t.y <> '' AND TRY_CAST(t.h AS INT) < 24 AND TRY_CAST(t.mi AS INT) < 60 AND TRY_CAST(t.s AS INT) < 60
             THEN try(make_timestamp(TRY_CAST(t.y AS BIGINT), TRY_CAST(t.mo AS BIGINT), TRY_CAST(t.d AS BIGINT),
                                     TRY_CAST(t.h AS BIGINT), TRY_CAST(t.mi AS BIGINT), TRY_CAST(t.s AS DOUBLE)))
        END AS ts
    FROM json_typed
),
syslog_rest AS (
    SELECT source_file, line_no, line, format,
        CASE WHEN starts_with(line, '<')
             THEN coalesce(try_cast(nullif(regexp_extract(substr(line, 2), '^(\d+)', 1), '') AS INTEGER), 0)
             ELSE 0 END AS priority,
        -- An opening '<' always takes the text up to the first '>' (or the whole line).
        CASE WHEN NOT starts_with(line, '<') THEN line
             WHEN strpos(line, '>') > 0 THEN substr(line, strpos(line, '>') + 1)
             ELSE '' END AS rest
    FROM tagged WHERE format = 'syslog'
),
syslog_groups AS (
    SELECT *,
        regexp_matches(rest, '(?s)^([A-Za-z]{0,3}) *(\d*) *([^:]*:[^:]*:\d*)') AS ok,
        regexp_extract(rest, '(?s)^([A-Za-z]{0,3}) *(\d*) *([^:]*:[^:]*:\d*)\s*([^ ]*)\s*([^\[:]*)(?:\[([^\]]*)\]?)?:?\s*(.*)',
                       ['mon', 'day', 'clock', 'host', 'service', 'pid', 'message']) AS g
    FROM syslog_rest
),
syslog_typed AS (
    SELECT source_file, line_no, line, format, priority,
        g.host AS hostname, g.service AS service,
        CASE WHEN ok THEN coalesce(try_cast(nullif(regexp_extract(g.pid, '^(\d+)', 1), '') AS INTEGER), 0) ELSE 0 END AS pid,
        g.message AS message,
        contains(g.message, 'authentication failure') OR contains(g.message, 'Failed password')
            OR contains(g.message, 'invalid user') AS is_auth_failure,
        contains(g.service, 'sudo') AS is_sudo_attempt,
        contains(g.message, 'REJECT') OR contains(g.message, 'DROP') AS is_firewall_block,
        g.mon AS mon, g.day AS day,
        regexp_extract(g.clock, '^(\d{1,2}):(\d{1,2}):(\d{1,2})$', ['h', 'mi', 's']) AS c
    FROM syslog_groups
),
syslog_done AS (
    SELECT * EXCLUDE (mon, day, c),
        CASE WHEN regexp_matches(day, '^\d{1,2}$') AND c.h <> ''
                  AND TRY_CAST(c.h AS INT) < 24 AND TRY_CAST(c.mi AS INT) < 60 AND TRY_CAST(c.s AS INT) < 60
                  AND list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], mon) IS NOT NULL
             THEN try(make_timestamp(2024,
                                     list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], mon),
                                     TRY_CAST(day AS BIGINT), TRY_CAST(c.h AS BIGINT), TRY_CAST(c.mi AS BIGINT),
                                     TRY_CAST(c.s AS DOUBLE)))
        END AS ts,
        CASE WHEN (contains(message, 'authentication failure') OR contains(message, 'Failed password')
                   OR contains(message, 'invalid user')) AND strpos(message, 'from ') > 0
             THEN nullif(regexp_extract(message, '(?s)from ([^ ]*)', 1), '') END AS auth_ip
    FROM syslog_typed
),
nginx_typed AS (
    SELECT source_file, line_no, line, format,
        CASE
            WHEN strpos(line, '[') = 0 THEN 0
            WHEN starts_with(substr(line, strpos(line, '[') + 1), 'debug') THEN 0
            WHEN starts_with(substr(line, strpos(line, '[') + 1), 'info') THEN 1
            WHEN starts_with(substr(line, strpos(line, '[') + 1), 'notice') THEN 2
            WHEN starts_with(substr(line, strpos(line, '[') + 1), 'warn') THEN 3
            WHEN starts_with(substr(line, strpos(line, '[') + 1), 'error') THEN 4
            WHEN starts_with(substr(line, strpos(line, '[') + 1), 'crit') THEN 5
            WHEN starts_with(substr(line, strpos(line, '[') + 1), 'alert') THEN 6
            WHEN starts_with(substr(line, strpos(line, '[') + 1), 'emerg') THEN 7
            ELSE 0
        END AS level,
        coalesce(try_cast(nullif(regexp_extract(line, '(?s)^[^\]]*\].(?:(\d+)(?:#(\d+))?)?', 1), '') AS INTEGER), 0) AS pid,
        coalesce(try_cast(nullif(regexp_extract(line, '(?s)^[^\]]*\].(?:(\d+)(?:#(\d+))?)?', 2), '') AS INTEGER), 0) AS tid,
        coalesce(try_cast(nullif(regexp_extract(line, '(?s)^[^*]*\*(\d*)', 1), '') AS BIGINT), 0) AS connection_id,
        regexp_extract(line, '(?s)^[^\]]*\].[^:]*:.(.*?)(?:, client:|$)', 1) AS message,
        nullif(regexp_extract(line, 'client: ([^, ]*)', 1), '') AS ip,
        regexp_extract(line, '^(\d{4})/(\d{1,2})/(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})',
                       ['y', 'mo', 'd', 'h', 'mi', 's']) AS t
    FROM tagged WHERE format = 'nginx'
),
nginx_done AS (
    SELECT * EXCLUDE (t),
        CASE WHEN t.y <> '' AND TRY_CAST(t.h AS INT) < 24 AND TRY_CAST(t.mi AS INT) < 60 AND TRY_CAST(t.s AS INT) < 60
             THEN try(make_timestamp(TRY_CAST(t.y AS BIGINT), TRY_CAST(t.mo AS BIGINT), TRY_CAST(t.d AS BIGINT),
                                     TRY_CAST(t.h AS BIGINT), TRY_CAST(t.mi AS BIGINT), TRY_CAST(t.s AS DOUBLE)))
        END AS ts
    FROM nginx_typed
),
-- Classification, one CTE per format. f_* are texts with ASCII case folded.
apache_events AS (
    SELECT *,
        (status_code IN (401, 403)) AS r1,
        (contains(f_url, ''' or ''') OR contains(f_url, 'union select') OR contains(f_url, 'drop table')
         OR contains(f_url, '1=1') OR contains(f_url, 'admin''--')) AS r2,
        (contains(f_url, '<script') OR contains(f_url, 'javascript:') OR contains(f_url, 'onerror=')
         OR contains(f_url, 'onload=')) AS r3,
        (contains(url, '../') OR contains(url, '..\')) AS r4,
        (contains(f_agent, 'nikto') OR contains(f_agent, 'sqlmap') OR contains(f_agent, 'nmap')
         OR contains(f_agent, 'masscan')) AS r5,
        (response_size > 10485760) AS r6,
        (status_code BETWEEN 500 AND 599) AS r7,
        (status_code = 503) AS r8,
        (status_code = 404) AS r9
    FROM (SELECT *, lower(translate(coalesce(url, ''), 'İK', '��')) AS f_url,
                 lower(translate(coalesce(user_agent, ''), 'İK', '��')) AS f_agent
          FROM apache_typed WHERE accepted)
),
apache_classified AS (
    SELECT source_file, line_no, format, ts, nullif(ip, '') AS ip, CAST(NULL AS VARCHAR) AS auth_ip,
        status_code, status_code AS status,
        (CASE WHEN r1 OR r2 OR r3 OR r4 OR r5 THEN 1 ELSE 0 END)
          | (CASE WHEN r6 OR r7 OR r8 THEN 2 ELSE 0 END) | 4 | (CASE WHEN r7 THEN 8 ELSE 0 END) AS event_types,
        CASE WHEN r9 THEN 1 WHEN r8 THEN 4 WHEN r7 THEN 3 WHEN r6 THEN 2 WHEN r5 THEN 3 WHEN r4 THEN 3
             WHEN r3 THEN 3 WHEN r2 THEN 4 WHEN r1 THEN 2 ELSE 0 END AS severity,
        substr(CASE
            WHEN r8 THEN 'Service unavailable: possible overload'
            WHEN r7 THEN 'Server error ' || CAST(status_code AS VARCHAR) || ': ' || substr(url, 1, 230)
            WHEN r6 THEN 'Large response: ' || CAST(response_size AS VARCHAR) || ' bytes for ' || substr(url, 1, 180)
            WHEN r5 THEN 'Scanner detected: ' || substr(coalesce(user_agent, ''), 1, 230)
            WHEN r4 THEN 'Path traversal: ' || substr(url, 1, 228)
            WHEN r3 THEN 'XSS attempt: ' || substr(url, 1, 230)
            WHEN r2 THEN 'SQL Injection attempt: ' || substr(url, 1, 220)
            WHEN r1 THEN 'Unauthorized access: ' || substr(url, 1, 100) || ' from ' || substr(coalesce(ip, ''), 1, 40)
            WHEN r9 THEN 'Not found: ' || substr(url, 1, 240)
            ELSE substr(method, 1, 15) || ' ' || substr(url, 1, 220) || ' - Status ' || CAST(status_code AS VARCHAR)
        END, 1, 255) AS description,
        CAST(NULL AS INTEGER) AS level, CAST(NULL AS INTEGER) AS priority, CAST(NULL AS VARCHAR) AS hostname,
        CAST(NULL AS INTEGER) AS pid, CAST(NULL AS VARCHAR) AS service, CAST(NULL AS VARCHAR) AS message,
        method, url
    FROM apache_events
),
json_events AS (
    SELECT *,
        (contains(f_msg, 'authentication failed') OR contains(f_msg, 'invalid credentials')
         OR contains(f_msg, 'unauthorized') OR contains(f_msg, 'access denied')
         OR contains(f_msg, 'permission denied')) AS r1,
        (contains(f_svc, 'auth') OR contains(f_svc, 'security') OR contains(f_svc, 'firewall')) AS r2,
        (contains(f_msg, 'timeout') OR contains(f_msg, 'slow query') OR contains(f_msg, 'high latency')
         OR contains(f_msg, 'connection pool exhausted') OR contains(f_msg, 'out of memory')
         OR contains(f_msg, 'cpu') OR (contains(f_msg, 'took') AND contains(f_msg, 'ms'))) AS r3,
        (contains(f_svc, 'database') OR contains(f_svc, 'cache') OR contains(f_svc, 'redis')
         OR contains(f_svc, 'postgres') OR contains(f_svc, 'mysql')) AS r4,
        (contains(f_svc, 'api') OR contains(f_svc, 'gateway') OR contains(f_svc, 'proxy')) AS r5,
        (contains(f_msg, 'rate limit') OR contains(f_msg, 'throttled')) AS r6
    FROM (SELECT *, lower(translate(service, 'İK', '��')) AS f_svc,
                 lower(translate(message, 'İK', '��')) AS f_msg FROM json_done)
),
json_classified AS (
    SELECT source_file, line_no, format, ts, ip, CAST(NULL AS VARCHAR) AS auth_ip,
        CAST(NULL AS INTEGER) AS status_code, 0 AS status,
        (CASE WHEN r1 OR r2 OR r6 THEN 1 ELSE 0 END) | (CASE WHEN r3 OR r4 THEN 2 ELSE 0 END)
          | (CASE WHEN r5 OR r6 THEN 4 ELSE 0 END) | (CASE WHEN level >= 3 THEN 8 ELSE 0 END) AS event_types,
        CASE WHEN r1 THEN 3 ELSE level END AS severity,
        substr('[' || substr(service, 1, 60) || '] '
               || CASE level WHEN 0 THEN 'INFO' WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH'
                             WHEN 4 THEN 'CRITICAL' ELSE 'UNKNOWN' END
               || ': ' || substr(message, 1, 160), 1, 255) AS description,
        level, CAST(NULL AS INTEGER) AS priority, CAST(NULL AS VARCHAR) AS hostname,
        CAST(NULL AS INTEGER) AS pid, service, message,
        CAST(NULL AS VARCHAR) AS method, CAST(NULL AS VARCHAR) AS url
    FROM json_events
),
syslog_events AS (
    SELECT *,
        (is_sudo_attempt AND (contains(f_msg, 'authentication failure') OR contains(f_msg, 'incorrect password'))) AS r2b,
        (f_svc IN ('sshd', 'sudo', 'pam') OR contains(f_svc, 'firewall') OR contains(f_svc, 'iptables')) AS r4,
        (contains(f_msg, 'failed password') OR contains(f_msg, 'invalid user')) AS r5,
        (contains(f_msg, 'kernel panic') OR contains(f_msg, 'out of memory') OR contains(f_msg, 'oom')) AS r6,
        (contains(f_msg, 'segmentation fault') OR contains(f_msg, 'core dumped') OR contains(f_msg, 'died')
         OR contains(f_msg, 'crashed')) AS r7,
        (contains(f_svc, 'nginx') OR contains(f_svc, 'apache') OR contains(f_svc, 'http')) AS r8,
        (contains(f_msg, 'connection') OR contains(f_msg, 'connect')) AS r9
    FROM (SELECT *, lower(translate(service, 'İK', '��')) AS f_svc,
                 lower(translate(message, 'İK', '��')) AS f_msg FROM syslog_done)
),
syslog_classified AS (
    SELECT source_file, line_no, format, ts, CAST(NULL AS VARCHAR) AS ip, auth_ip,
        CAST(NULL AS INTEGER) AS status_code, 0 AS status,
        (CASE WHEN is_auth_failure OR is_sudo_attempt OR is_firewall_block OR r4 OR r5 THEN 1 ELSE 0 END)
          | (CASE WHEN r6 OR r7 THEN 10 ELSE 0 END) | (CASE WHEN r8 OR r9 THEN 4 ELSE 0 END) AS event_types,
        CASE WHEN r7 OR r6 OR r5 THEN 4 WHEN is_firewall_block THEN 2 WHEN r2b THEN 4
             WHEN is_auth_failure THEN 3
             ELSE [4, 4, 3, 3, 2, 1, 1, 0][(priority & 7) + 1] END AS severity,
        substr(CASE WHEN is_auth_failure THEN 'Auth failure: ' || substr(message, 1, 228)
                    ELSE substr(service, 1, 60) || '[' || CAST(pid AS VARCHAR) || ']: ' || substr(message, 1, 180)
               END, 1, 255) AS description,
        CAST(NULL AS INTEGER) AS level, priority, hostname, pid, service, message,
        CAST(NULL AS VARCHAR) AS method, CAST(NULL AS VARCHAR) AS url
    FROM syslog_events
),
nginx_events AS (
    SELECT *,
        (contains(f_msg, 'access forbidden') OR contains(f_msg, 'denied') OR contains(f_msg, 'not allowed')) AS r1,
        (contains(f_msg, 'ssl') OR contains(f_msg, 'certificate')) AS r2,
        (contains(f_msg, 'upstream timed out') OR contains(f_msg, 'connection refused')
         OR contains(f_msg, 'connection reset') OR contains(f_msg, 'no live upstreams')) AS r3,
        contains(f_msg, 'limiting requests') AS r4,
        contains(f_msg, 'too large') AS r5
    FROM (SELECT *, lower(translate(message, 'İK', '��')) AS f_msg FROM nginx_done)
),
nginx_sev AS (
    SELECT *,
        CASE WHEN r4 THEN 2 WHEN r3 THEN 3 WHEN r1 THEN 2
             ELSE [0, 1, 1, 2, 3, 3, 4, 4][level + 1] END AS severity
    FROM nginx_events
),
nginx_classified AS (
    SELECT source_file, line_no, format, ts, ip, CAST(NULL AS VARCHAR) AS auth_ip,
        CAST(NULL AS INTEGER) AS status_code, CASE WHEN level >= 4 THEN 502 ELSE 0 END AS status,
        (CASE WHEN r1 OR r2 THEN 1 ELSE 0 END) | (CASE WHEN r3 OR r4 OR r5 THEN 2 ELSE 0 END) | 4 AS event_types,
        severity,
        substr('Nginx [' || CASE severity WHEN 0 THEN 'INFO' WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM'
                                          WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' ELSE 'UNKNOWN' END
               || ']: ' || substr(message, 1, 180) || ' (' || substr(coalesce(ip, ''), 1, 40) || ')', 1, 255) AS description,
        level, CAST(NULL AS INTEGER) AS priority, CAST(NULL AS VARCHAR) AS hostname,
        CAST(NULL AS INTEGER) AS pid, CAST(NULL AS VARCHAR) AS service, message,
        CAST(NULL AS VARCHAR) AS method, CAST(NULL AS VARCHAR) AS url
    FROM nginx_sev
),
unparsed AS (
    SELECT source_file, line_no, format, CAST(NULL AS TIMESTAMP) AS ts, CAST(NULL AS VARCHAR) AS ip,
        CAST(NULL AS VARCHAR) AS auth_ip, CAST(NULL AS INTEGER) AS status_code, CAST(NULL AS INTEGER) AS status,
        CAST(NULL AS INTEGER) AS event_types, CAST(NULL AS INTEGER) AS severity, CAST(NULL AS VARCHAR) AS description,
        CAST(NULL AS INTEGER) AS level, CAST(NULL AS INTEGER) AS priority, CAST(NULL AS VARCHAR) AS hostname,
        CAST(NULL AS INTEGER) AS pid, CAST(NULL AS VARCHAR) AS service, CAST(NULL AS VARCHAR) AS message,
        CAST(NULL AS VARCHAR) AS method, CAST(NULL AS VARCHAR) AS url
    FROM (SELECT source_file, line_no, format FROM tagged WHERE format = 'unknown'
          UNION ALL
          SELECT source_file, line_no, format FROM apache_typed WHERE NOT accepted)
),
events AS (
    SELECT *, event_types IS NOT NULL AS parsed FROM (
        SELECT * FROM apache_classified
        UNION ALL SELECT * FROM json_classified
        UNION ALL SELECT * FROM syslog_classified
        UNION ALL SELECT * FROM nginx_classified
        UNION ALL SELECT * FROM unparsed)
),
mode_rows AS (
    SELECT m.mode, e.* FROM events e
    JOIN (VALUES ('full', 15), ('security', 1), ('performance', 2), ('traffic', 4)) AS m(mode, mask)
      ON e.parsed AND e.event_types <> 0 AND (e.event_types & m.mask) <> 0
)
