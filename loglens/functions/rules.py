"""Detection rules as Spark Column predicates.

Every rule is a built-in expression (``rlike``, ``isin``, ``startswith``), so it
runs inside whole-stage codegen and never leaves the JVM. Text is matched exactly
as stored: no trimming, and case only matters where a rule says so.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Private and loopback IPv4 prefixes: 10/8, 127/8, 192.168/16 and 172.16/12,
# tested on the address text. Everything else, including IPv6 text, 169.254.*,
# the empty string and junk, is external. A null address counts as internal.
INTERNAL_IP_PATTERN = r"^(10|127|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\."

# Firewall verdicts that mean the connection was stopped (substring, any case).
# "Denied" deliberately does not match "deny".
BLOCKED_PATTERN = r"(?i)(block|deny|drop|reject)"

# Failed authentication, broad form: used by the failure rate, brute force and score.
FAIL_BROAD_PATTERN = r"(?i)(fail|denied)"

# Failed authentication, narrow form: used by attacker ranking, brute-force
# candidates and failures per account. "Access Denied" is not a failure here.
FAIL_NARROW_PATTERN = r"(?i)fail"

# Known-bad domains, matched exactly and case-sensitively (no subdomains).
DOMAIN_BLOCKLIST = (
    "phish.bad-actor.ru",
    "malware-c2.net",
    "evil-corp.xyz",
    "trojan-download.pw",
    "botnet-cmd.cn",
)

# Suspicious top-level domains: eight for detection and scoring, five for the DNS panel.
SUSPICIOUS_TLDS = ("ru", "cn", "xyz", "pw", "tk", "ml", "ga", "cf")
SUSPICIOUS_TLDS_SHORT = ("ru", "cn", "xyz", "pw", "tk")

# Service names of well-known destination ports; any other port is "other".
PORT_SERVICES = {443: "HTTPS", 22: "SSH", 80: "HTTP", 3389: "RDP", 21: "FTP", 53: "DNS", 25: "SMTP"}

# Exact outcome texts reported by the per-address outcome cross-tab.
OUTCOME_SUCCESS = "Success"
OUTCOME_FAILED_LOGIN = "Failed Login"


def tld_pattern(tlds: tuple[str, ...]) -> str:
    """Case-insensitive "ends with .<tld>" pattern; ``\\z`` is the true end of text,
    so a trailing dot or line break prevents the match."""
    return r"(?i)\.(" + "|".join(tlds) + r")\z"


@dataclass(frozen=True)
class Rules:
    """The detection settings; every operator takes one, defaulting to ``DEFAULT_RULES``."""

    internal_ip: str = INTERNAL_IP_PATTERN
    blocked: str = BLOCKED_PATTERN
    fail_broad: str = FAIL_BROAD_PATTERN
    fail_narrow: str = FAIL_NARROW_PATTERN
    blocklist: tuple[str, ...] = DOMAIN_BLOCKLIST
    tlds: tuple[str, ...] = SUSPICIOUS_TLDS
    tlds_short: tuple[str, ...] = SUSPICIOUS_TLDS_SHORT
    min_failures: int = 5
    spray_threshold: float = 35.0


DEFAULT_RULES = Rules()


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_internal(ip: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True for private/loopback prefixes and for null; never null itself."""
    ip = _c(ip)
    return ip.isNull() | ip.rlike(rules.internal_ip)


def is_external(ip: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True for a non-null address outside the internal prefixes."""
    ip = _c(ip)
    return ip.isNotNull() & ~ip.rlike(rules.internal_ip)


def is_blocked(action: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Null-safe: a null verdict is not blocked."""
    return F.coalesce(_c(action).rlike(rules.blocked), F.lit(False))


def is_failure_broad(action: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(_c(action).rlike(rules.fail_broad), F.lit(False))


def is_failure_narrow(action: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(_c(action).rlike(rules.fail_narrow), F.lit(False))


def is_blocklisted(domain: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(_c(domain).isin(*rules.blocklist), F.lit(False))


def has_suspicious_tld(domain: str | Column, rules: Rules = DEFAULT_RULES, short: bool = False) -> Column:
    tlds = rules.tlds_short if short else rules.tlds
    return F.coalesce(_c(domain).rlike(tld_pattern(tlds)), F.lit(False))


def is_suspicious_domain(domain: str | Column, rules: Rules = DEFAULT_RULES, short: bool = False) -> Column:
    """Blocklisted, or under a suspicious top-level domain."""
    return is_blocklisted(domain, rules) | has_suspicious_tld(domain, rules, short)


def port_label(port: str | Column) -> Column:
    """``443 (HTTPS)``, ``4444 (other)``; null for a null port."""
    port = _c(port)
    services = F.create_map(*[x for p, name in PORT_SERVICES.items() for x in (F.lit(p), F.lit(name))])
    service = F.coalesce(F.try_element_at(services, port), F.lit("other"))
    return F.concat(port.cast("string"), F.lit(" ("), service, F.lit(")"))
