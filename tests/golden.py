"""Hand-traced log lines that between them fire every classification rule.

Each entry: (id, line, format, event_types, severity, description); the last
three are None for lines no parser accepts. With year 2024 every readable time
is 2024-02-13 10:23:45 UTC. All addresses and names are made up for the tests.
"""

GOLDEN = [
    ("a1", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0200] "GET /home HTTP/1.1" 200 512 "-" "curl/8"', "apache", 4, 0, "GET /home - Status 200"),
    ("a2", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "POST /admin HTTP/1.1" 403 9', "apache", 5, 2, "Unauthorized access: /admin from 10.0.0.1"),
    ("a3", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET /q?1=1 HTTP/1.1" 200 9', "apache", 5, 4, "SQL Injection attempt: /q?1=1"),
    ("a4", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET /q?1=1 HTTP/1.1" 404 9', "apache", 5, 1, "SQL Injection attempt: /q?1=1"),
    ("a5", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET /q?1=1<SCRIPT> HTTP/1.1" 200 9', "apache", 5, 3, "XSS attempt: /q?1=1<SCRIPT>"),
    ("a6", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET /../etc HTTP/1.1" 200 9', "apache", 5, 3, "Path traversal: /../etc"),
    ("a7", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET / HTTP/1.1" 200 9 "-" "Nikto/2"', "apache", 5, 3, "Scanner detected: Nikto/2"),
    ("a8", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET /big HTTP/1.1" 200 10485761', "apache", 6, 2, "Large response: 10485761 bytes for /big"),
    ("a9", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET /big HTTP/1.1" 200 10485760', "apache", 4, 0, "GET /big - Status 200"),
    ("a10", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET /x HTTP/1.1" 500 9', "apache", 14, 3, "Server error 500: /x"),
    ("a11", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET /x HTTP/1.1" 503 9', "apache", 14, 4, "Service unavailable: possible overload"),
    ("a12", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET /gone HTTP/1.1" 404 -', "apache", 4, 1, "Not found: /gone"),
    ("a13", '10.0.0.1 - - [13/Feb/2024:10:23:45 +0000] "GET /q?a=x UNION SELECT y HTTP/1.1" 200 9', "apache", 4, 0, "GET /q?a=x - Status 200"),
    ("a14", '10.0.0.1 - bob [13/Feb/2024:10:23:45 +0000] "GET / HTTP/1.1" 200 9', "apache", None, None, None),
    ("a15", '10.0.0.1 - - [bad] "-" 408 0 "-" "-"', "apache", 4, 0, '-" 408 - Status 0'),
    ("j1", '{"timestamp":"2024-02-13T10:23:45Z","level":"INFO","service":"billing","message":"ok","metadata":{"ip":"10.0.0.1","user_id":7}}', "json", 0, 1, "[billing] LOW: ok"),
    ("j2", '{"timestamp":"2024-02-13T10:23:45Z","level":"FATAL","service":"billing","message":"Access denied","metadata":{"ip":"10.0.0.1"}}', "json", 9, 3, "[billing] CRITICAL: Access denied"),
    ("j3", '{"timestamp":"2024-02-13T10:23:45.5+01:00","level": "WARNING","service":"auth-api","message":"ok","ip":"10.0.0.1"}', "json", 5, 2, "[auth-api] MEDIUM: ok"),
    ("j4", '{"level":"INFO","service":"billing","message":"took 3 items"}', "json", 2, 1, "[billing] LOW: took 3 items"),
    ("j5", '{"level":"error","service":"redis","message":"throttled"}', "json", 7, 0, "[redis] INFO: throttled"),
    ("j6", '{"ctx":{"level":"ERROR"},"service":"billing","message":"failed"}', "json", 8, 3, "[billing] HIGH: failed"),
    ("j7", '{"message":"cut off', "json", 0, 0, "[] INFO: "),
    ("y1", "<38>Feb 13 10:23:45 h1 sshd[5]: Failed password for root from 10.0.0.1 port 22", "syslog", 1, 4, "Auth failure: Failed password for root from 10.0.0.1 port 22"),
    ("y2", "<44>Feb 13 10:23:45 h1 sudo[5]: authentication failure; user=x", "syslog", 1, 4, "Auth failure: authentication failure; user=x"),
    ("y3", "<32>Feb 13 10:23:45 h1 kernel: SRC=10.0.0.1 DROP", "syslog", 1, 2, "kernel[0]: SRC=10.0.0.1 DROP"),
    ("y4", "Feb 13 10:23:45 h1 cron[5]: tick", "syslog", 0, 4, "cron[5]: tick"),
    ("y5", "<46>Feb 13 10:23:45 h1 app[5]: room booked", "syslog", 10, 4, "app[5]: room booked"),
    ("y6", "<47>Feb 13 10:23:45 h1 httpd[5]: started", "syslog", 4, 0, "httpd[5]: started"),
    ("y7", "<46>Feb 13 10:23:45 h1 app[5]: crashed on connect", "syslog", 14, 4, "app[5]: crashed on connect"),
    ("y8", "<38>Feb 13 10:23:45 h1 login[5]: authentication failure", "syslog", 1, 3, "Auth failure: authentication failure"),
    ("n1", "2024/02/13 10:23:45 [warn] 7#0: *5 failed (111: Connection refused), client: 10.0.0.1, server: s", "nginx", 6, 3, "Nginx [HIGH]: *5 failed (111: Connection refused) (10.0.0.1)"),
    ("n2", "2024/02/13 10:23:45 [emerg] 7#0: *5 access forbidden, client: 10.0.0.1", "nginx", 5, 2, "Nginx [MEDIUM]: *5 access forbidden (10.0.0.1)"),
    ("n3", "2024/02/13 10:23:45 [error] 7#0: *5 bad certificate, client: 10.0.0.1", "nginx", 5, 3, "Nginx [HIGH]: *5 bad certificate (10.0.0.1)"),
    ("n4", "2024/02/13 10:23:45 [error] 7#0: *5 limiting requests, client: 10.0.0.1", "nginx", 6, 2, "Nginx [MEDIUM]: *5 limiting requests (10.0.0.1)"),
    ("n5", "2024/02/13 10:23:45 [info] 7#0: body too large", "nginx", 6, 1, "Nginx [LOW]: body too large ()"),
    ("n6", "2024/", "nginx", 4, 0, "Nginx [INFO]:  ()"),
    ("u1", '::1 - - [13/Feb/2024:10:23:45 +0000] "GET / HTTP/1.1" 200 9', "unknown", None, None, None),
    ("u2", "hello", "unknown", None, None, None),
]

# Expected per-mode counters over all golden lines:
# mode: (total, parsed, info, warn, error, critical, http_4xx, http_5xx, security, performance)
GOLDEN_SUMMARY = {
    "full": (38, 35, 11, 6, 9, 6, 3, 2, 15, 10),
    "security": (38, 35, 2, 4, 6, 3, 3, 2, 15, 1),
    "performance": (38, 35, 3, 2, 2, 3, 3, 2, 1, 10),
    "traffic": (38, 35, 10, 5, 6, 3, 3, 2, 10, 8),
}
