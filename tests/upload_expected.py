"""A plain-Python statement of the upload ingest rules, used as the expected
result for the Spark jobs. It reads every line into memory, so it is only for
small test inputs."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

ROLE_PATTERNS = {
    "ts": (r"time", r"date", r"ts\b", r"^dt$"),
    "src_ip": (r"src.*ip", r"source.*ip", r"client.*ip", r"from_ip", r"srcip"),
    "dst_ip": (r"dst.*ip", r"dest.*ip", r"target.*ip", r"to_ip", r"dstip"),
    "dst_port": (r"dst.*port", r"dest.*port", r"port"),
    "action": (r"action", r"result", r"status", r"outcome", r"verdict"),
    "user_name": (r"user", r"username", r"account", r"login"),
    "hostname": (r"host", r"machine", r"device", r"computer", r"asset"),
    "domain": (r"domain", r"fqdn", r"query", r"dns", r"url"),
    "threat": (r"threat", r"malware", r"signature", r"alert", r"rule", r"ioc"),
}
NULLS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
         "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def files_of(rows):
    """rows: (file_name, line_no, line) -> {file: {line_no: line}}"""
    files = defaultdict(dict)
    for f, n, line in rows:
        files[f][n] = line
    return files


def strip_cr(s):
    return s[:-1] if s.endswith("\r") else s


def header(lines):
    return strip_cr(lines[0]) if 0 in lines else None


def roles(hdr):
    cols = hdr.split(",")
    out = {}
    for role, pats in ROLE_PATTERNS.items():
        for p in pats:
            hit = next((i for i, c in enumerate(cols) if re.search(p, c.lower())), None)
            if hit is not None:
                out[role] = (hit + 1, cols[hit])
                break
    return out


def route(name, hdr):
    base = name.rsplit("/", 1)[-1].lower()
    for cat, words in (("auth", ("auth", "login")), ("dns", ("dns",)), ("malware", ("malware", "alert")),
                       ("firewall", ("firewall",))):
        if any(w in base for w in words):
            return cat
    r = roles(hdr)
    if "threat" in r:
        return "malware"
    if "domain" in r:
        return "dns"
    if "user_name" in r:
        return "auth"
    return "firewall"


def fields(line):
    return next(csv.reader([line]))


def data_lines(lines):
    for n in sorted(lines):
        if n >= 1:
            text = strip_cr(lines[n])
            if text != "":
                yield n, fields(text)


def rejected(files):
    out = {}
    for f, lines in files.items():
        h = header(lines)
        if h is None:
            continue
        if h == "":
            out[f] = "empty"
        elif any(len(v) > len(h.split(",")) for _, v in data_lines(lines)):
            out[f] = "too_many_fields"
    return out


def value(v):
    return None if v is None or v in NULLS else v


def parse_time(raw):
    if raw is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z?", raw)
    try:
        if m:
            y, mo, d, h, mi, s = (int(x) for x in m.groups()[:6])
            us = int((m.group(7) or "0").ljust(6, "0"))
            return dt.datetime(y, mo, d, h, mi, s, us)
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})", raw)
        if m:
            mo, d, y, h, mi = (int(x) for x in m.groups())
            return dt.datetime(y, mo, d, h, mi)
        if re.fullmatch(r"\d{1,12}", raw):
            return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(raw))
    except ValueError:
        return None
    return None


def parse_port(raw):
    if raw is not None and re.fullmatch(r"-?\d+(\.0)?", raw):
        n = int(raw.split(".")[0])
        return n if -2**31 <= n < 2**31 else None
    return None


def canonical(files):
    bad = rejected(files)
    out = []
    for f, lines in files.items():
        h = header(lines)
        if h is None or h == "" or f in bad:
            continue
        r, cat = roles(h), route(f, h)
        for n, vals in data_lines(lines):
            def get(role):
                if role not in r:
                    return None
                pos = r[role][0]
                return value(vals[pos - 1] if pos <= len(vals) else None)
            out.append((f, n, cat, parse_time(get("ts")), get("src_ip"), get("dst_ip"), parse_port(get("dst_port")),
                        get("action"), get("user_name"), get("hostname"), get("domain"), get("threat")))
    return out


def csv_values(files):
    bad = rejected(files)
    out = []
    for f, lines in files.items():
        h = header(lines)
        if h is None or h == "" or f in bad:
            continue
        cols = h.split(",")
        for n, vals in data_lines(lines):
            for i, c in enumerate(cols, start=1):
                out.append((f, n, i, c, value(vals[i - 1] if i <= len(vals) else None)))
    return out
