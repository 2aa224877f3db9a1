"""A plain-Python model of the click and document rules, written independently of the
Spark code, used to check the jobs row by row on small tables."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq


def load(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def parse(value):
    """(reject reason or None, parsed JSON or None) for a click-topic value."""
    if value is None or len(value) == 0:
        return "no_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        doc = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "not_object", doc
    ts = doc.get("time_stamp")
    if not (isinstance(ts, int) and not isinstance(ts, bool)):
        return "no_time", doc
    return None, doc


def text(doc, key):
    value = doc.get(key)
    return value if isinstance(value, str) else None


def clicks(base):
    """One dict per click id, from its earliest copy."""
    best = {}
    for m in load(base, "view_messages"):
        reason, doc = parse(m["value"])
        if reason:
            continue
        cid = text(doc, "id")
        key = cid if cid is not None else ("\0", m["partition"], m["offset"])
        order = (m["timestamp"], m["partition"], m["offset"])
        if key not in best or order < best[key][0]:
            best[key] = (order, doc)
    return [dict(doc=doc, id=text(doc, "id"), ts=doc["time_stamp"], arrived=order[0])
            for order, doc in best.values()]


BROWSERS = [(["Edg/"], "Edge"), (["OPR/"], "Opera"), (["SamsungBrowser/"], "Samsung Internet"),
            (["CriOS/"], "Chrome Mobile iOS"), (["GSA/"], "Google"), (["FBAN"], "Facebook"),
            (["Firefox/"], "Firefox"), (["Trident/"], "IE"), (["Chrome/"], "Chrome"),
            (["Version/", "Safari/"], "Safari")]
SYSTEMS = [(["iPhone", "iPad", "iPod"], "iOS"), (["Android"], "Android"), (["Windows"], "Windows"),
           (["Mac OS X"], "Mac OS X"), (["Linux", "X11"], "Linux")]


def browser(ua):
    for tokens, family in BROWSERS:
        if ua and all(t in ua for t in tokens):
            return family
    return "Other"


def os_family(ua):
    for tokens, family in SYSTEMS:
        if ua and any(t in ua for t in tokens):
            return family
    return "Other"


def host(url):
    if url is None or "//" not in url:
        return None
    rest = url[url.index("//") + 2:]
    return re.match(r"[^/:?#]*", rest).group(0).lower()


def country(url):
    h = host(url)
    if h is None:
        return "Unknown"
    label = h.split(".")[-1]
    if label == "uk":
        return "GB"
    return label.upper() if re.fullmatch(r"[a-z]{2}", label) else "Unknown"


def local(ts, offset_hours=0):
    t = dt.datetime.fromtimestamp(ts, dt.timezone.utc) + dt.timedelta(hours=offset_hours)
    return t.date(), t.hour


def option_maps(doc):
    options = doc.get("option")
    if not isinstance(options, list):
        return None
    out = []
    for e in options:
        if not isinstance(e, dict):
            out.append(None)
            continue
        out.append({k: (v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":")))
                    for k, v in e.items()})
    return out


def doc_status(value):
    """(status, doc_key) for a document-topic value."""
    if value is None:
        return "bad_json", None
    try:
        raw = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        doc = json.loads(raw)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    if "_id" not in doc:
        return "no_id", None
    return "ok", json.dumps(doc["_id"], separators=(",", ":"), ensure_ascii=False)
