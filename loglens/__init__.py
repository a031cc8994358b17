"""loglens: security, performance and traffic analytics over server logs on Spark.

Raw lines from Apache access logs, JSON application logs, RFC 3164 syslog and
Nginx error logs are tagged with their format, parsed into typed columns,
classified into event categories with a severity and a description, and then
counted, ranked and scanned for brute-force attempts and server-error streaks.
Every step is a DataFrame transformation built from Spark SQL expressions, so
the whole pipeline runs as one lazy plan that Catalyst optimises.
"""

__all__ = ["MODES", "MODE_BITS"]

# Analysis modes and the category bit each one selects; "full" keeps every
# categorised event.
MODE_BITS = {"full": 15, "security": 1, "performance": 2, "traffic": 4}
MODES = ["full", "security", "performance", "traffic"]
