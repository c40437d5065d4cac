"""A plain-Python model of the lake's rules, used to check the Spark jobs on small tables.

Everything here is deliberately naive: records are read into Python objects and
each job is recomputed with loops and dictionaries, sharing no code with the
library.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
BLANKS = "".join(chr(c) for c in range(0x21))


def load_records(folder: str, name: str = "activity_records") -> list[dict]:
    table = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in table:
        r["ms"] = (r["timestamp"] - EPOCH) // dt.timedelta(milliseconds=1)
    return table


def load_settings(folder: str) -> dict[str, str]:
    rows = pq.read_table(f"{folder}/job_settings.parquet").to_pylist()
    out = {}
    for r in sorted(rows, key=lambda r: r["source"] == "ssl"):
        out[r["setting"]] = r["value"]
    return out


def distinct(records: list[dict]) -> list[dict]:
    seen = {}
    for r in records:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


# -- lenient reading -------------------------------------------------------------


def _single_to_double(text: str) -> str:
    return re.sub(r"'([^'\\]*)'", lambda m: json.dumps(m.group(1)), text)


def lenient_object(value: bytes | None):
    if value is None or len(value) == 0:
        return None
    text = value.decode("utf-8", errors="replace").lstrip()
    decoder = json.JSONDecoder(parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    for candidate in (text, _single_to_double(text)):
        try:
            obj, _ = decoder.raw_decode(candidate)
        except ValueError:
            continue
        return obj if isinstance(obj, dict) else None
    return None


def _num_text(x: decimal.Decimal) -> str:
    if x == x.to_integral_value() and "E" not in str(x) and "." not in str(x):
        return str(int(x))
    f = float(x)
    if f == int(f) and abs(f) < 1e7:
        return f"{int(f)}.0"
    return repr(f)


def compact(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, decimal.Decimal):
        return _num_text(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join("null" if e is None else compact(e) for e in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + ("null" if e is None else compact(e)) for k, e in v.items()) + "}"
    raise TypeError(type(v))


def leaf(obj, *path):
    """Leaf text rule: text as is, other JSON values as compact JSON, absent or null as None."""
    cur = obj
    for i, p in enumerate(path):
        if not isinstance(cur, dict):
            return None
        cur = cur.get(p)
        if i < len(path) - 1 and cur is not None and not isinstance(cur, dict):
            return None
    if cur is None:
        return None
    if isinstance(cur, str):
        return cur
    return compact(cur)


def event_type(rec):
    return leaf(lenient_object(rec["value"]), "eventType")


def routes_of(et, patterns=("Closed", "Review", "ReviewCase")):
    if et is None:
        return ["unroutable"]
    closed, review, case = patterns
    out = [n for n, p in (("closed", closed), ("review", review), ("review_cases", case)) if p in et]
    return out or ["default"]


# -- column rules ------------------------------------------------------------------


def token(card_id):
    if card_id is None:
        return None
    c = card_id.strip(BLANKS)
    prefix = c[:6].rstrip(BLANKS)
    salted = "00000" if len(c) < 2 else (c + c[2:12]).rstrip(BLANKS)
    return prefix + hashlib.sha256(salted.encode("utf-8")).hexdigest().lstrip("0")


def _epoch(text):
    m = re.fullmatch(r"\+?([0-9]+)", text)
    if not m:
        return None
    ms = int(m.group(1))
    return ms if ms <= 253402300799999 else None


def fmt_ms(ms: int) -> str:
    t = EPOCH + dt.timedelta(milliseconds=ms)
    base = t.strftime("%Y-%m-%d %H:%M:%S")
    return base if ms % 1000 == 0 else f"{base}.{ms % 1000:03d}"


def norm_time(text):
    if text is None:
        return None
    if "T" in text:
        head, _, rest = text.partition("T")
        if set(rest) <= {"T"}:
            return None
        seg = rest.split("T")[0]
        if seg and set(seg) <= {"Z"}:
            return None
        return head + " " + seg.split("Z")[0]
    if "-" in text or ":" in text:
        return text
    ms = _epoch(text)
    return None if ms is None else fmt_ms(ms)


def date_rule(text):
    if text is None:
        return " "
    if "T" in text:
        return None if set(text) <= {"T"} else text.split("T")[0]
    if "-" in text or ":" in text:
        return text[:10] if len(text) >= 10 else None
    ms = _epoch(text)
    return None if ms is None else fmt_ms(ms)[:10]


def record_date(rec) -> str:
    return fmt_ms(rec["ms"])[:10]


# -- jobs --------------------------------------------------------------------------


def parsed(records):
    out = []
    for r in distinct(records):
        obj = lenient_object(r["value"])
        et = leaf(obj, "eventType")
        out.append((r, obj, et, routes_of(et)))
    return out


def card_activity_timeline(records):
    acc = {}
    for r, obj, et, routes in parsed(records):
        tokens = {token(leaf(obj, "tid", "id"))} if "closed" in routes else set()
        if "review" in routes:
            tokens.add(token(leaf(obj, "entity", "id")))
        c, v, k = (int(name in routes) for name in ("closed", "review", "review_cases"))
        for tok in tokens:
            if tok is None:
                continue
            a = acc.setdefault(tok, [r["timestamp"], r["timestamp"], 0, 0, 0])
            a[0] = min(a[0], r["timestamp"])
            a[1] = max(a[1], r["timestamp"])
            a[2] += c
            a[3] += v
            a[4] += k
    return [(t, *v) for t, v in acc.items()]


def _digits(text):
    return int(text) if text is not None and re.fullmatch(r"[0-9]+", text) else None


def analyst_daily_workload(records):
    acc = {}
    for r, obj, et, routes in parsed(records):
        if "review" not in routes:
            continue
        user = leaf(obj, "user")
        if user is None:
            continue
        a = acc.setdefault((user, record_date(r)), [0, 0, 0, set()])
        a[0] += 1
        a[1] += int("review_cases" in routes)
        d = _digits(leaf(obj, "durationInSeconds"))
        a[2] += d or 0
        il = leaf(obj, "incidentListId")
        if il is not None:
            a[3].add(il)
    return [(u, d, a[0], a[1], a[2], len(a[3])) for (u, d), a in acc.items()]


def review_outcomes_by_tenant(records):
    acc = defaultdict(int)
    for r, obj, et, routes in parsed(records):
        if "review" not in routes:
            continue
        s = leaf(obj, "reviewStatus")
        s = None if s is None else s.strip().lower()
        acc[(leaf(obj, "entity", "tenant"), record_date(r), s or "unknown")] += 1
    return [(*k, v) for k, v in acc.items()]


def amount(obj, member):
    ia = obj.get("originatingEvent") if isinstance(obj, dict) else None
    ia = ia.get("internalAmount") if isinstance(ia, dict) else None
    if not isinstance(ia, dict):
        return None
    v = ia.get(member)
    if isinstance(v, bool) or v is None:
        return None
    try:
        x = decimal.Decimal(v) if isinstance(v, str) else v
    except decimal.InvalidOperation:
        return None
    if not isinstance(x, decimal.Decimal) or not x.is_finite():
        return None
    q = x.quantize(decimal.Decimal("0.00000001"), rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < 10000 else None


def case_amounts_by_currency(records):
    acc = {}
    for r, obj, et, routes in parsed(records):
        if "review_cases" not in routes:
            continue
        cur = leaf(obj, "originatingEvent", "internalAmount", "currency")
        cur = None if cur is None or cur.strip() == "" else cur.strip().upper()
        v = amount(obj, "value")
        a = acc.setdefault((record_date(r), cur), [0, 0, decimal.Decimal(0), None, None])
        a[0] += 1
        if v is not None:
            a[1] += 1
            a[2] += v
            a[3] = v if a[3] is None else min(a[3], v)
            a[4] = v if a[4] is None else max(a[4], v)
    return [(d, c, a[0], a[1], a[2] if a[1] else None, a[3], a[4]) for (d, c), a in acc.items()]


def top_merchants_by_cases(records, k=20):
    acc = {}
    for r, obj, et, routes in parsed(records):
        if "review_cases" not in routes:
            continue
        m = leaf(obj, "originatingEvent", "merchant", "merchantId")
        if m is None:
            continue
        a = acc.setdefault((r["topic"], m), [0, set(), None])
        a[0] += 1
        t = token(leaf(obj, "entity", "id"))
        if t is not None:
            a[1].add(t)
        v = amount(obj, "value")
        if v is not None:
            a[2] = v if a[2] is None else a[2] + v
    out = []
    for topic in {t for t, _ in acc}:
        ranked = sorted(((m, a) for (t, m), a in acc.items() if t == topic), key=lambda x: (-x[1][0], x[0].encode()))
        for i, (m, a) in enumerate(ranked[:k], 1):
            out.append((topic, i, m, a[0], len(a[1]), a[2]))
    return out


def rule_hit_counts(records):
    acc = defaultdict(int)
    for r, obj, et, routes in parsed(records):
        if "review" not in routes:
            continue
        text = leaf(obj, "rules")
        try:
            arr = json.loads(text) if text is not None else None
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            continue
        for rule in {e for e in arr if isinstance(e, str)}:
            acc[(record_date(r), rule)] += 1
    return [(*k, v) for k, v in acc.items()]


def incident_list_summary(records):
    acc = {}
    for r, obj, et, routes in parsed(records):
        if "review" not in routes:
            continue
        il = leaf(obj, "incidentListId")
        if il is None:
            continue
        a = acc.setdefault(il, [0, 0, set(), set(), r["timestamp"], r["timestamp"]])
        a[0] += 1
        a[1] += int("review_cases" in routes)
        t = token(leaf(obj, "entity", "id"))
        if t is not None:
            a[2].add(t)
        u = leaf(obj, "user")
        if u is not None:
            a[3].add(u)
        a[4] = min(a[4], r["timestamp"])
        a[5] = max(a[5], r["timestamp"])
    return [(il, a[0], a[1], len(a[2]), len(a[3]), a[4], a[5]) for il, a in acc.items()]


def time_to_close(records):
    closes, reviews = [], defaultdict(list)
    for r, obj, et, routes in parsed(records):
        if "closed" in routes:
            t = token(leaf(obj, "tid", "id"))
            if t is not None:
                closes.append((r, t))
        if "review" in routes:
            t = token(leaf(obj, "entity", "id"))
            if t is not None:
                reviews[t].append(r["timestamp"])
    out = []
    for r, t in closes:
        before = [x for x in reviews.get(t, []) if x <= r["timestamp"]]
        last = max(before) if before else None
        secs = None if last is None else math.floor((r["timestamp"] - last).total_seconds())
        out.append((r["topic"], r["partition"], r["offset"], t, r["timestamp"], last, secs))
    return out


def tenant_daily_volume(records):
    acc = {}
    for r, obj, et, routes in parsed(records):
        tenant = None if r["key"] is None else r["key"].decode("utf-8", errors="replace")
        a = acc.setdefault((tenant, record_date(r)), defaultdict(int))
        a["records"] += 1
        for route in routes:
            a[route] += 1
    names = ("records", "closed", "review", "review_cases", "default", "unroutable")
    return [(t, d, *[a[n] for n in names]) for (t, d), a in acc.items()]


def analyst_sessions(records, gap=dt.timedelta(minutes=30)):
    events = defaultdict(list)
    for r, obj, et, routes in parsed(records):
        if "default" in routes:
            u = leaf(obj, "username")
            if u is not None:
                events[u].append(r["timestamp"])
    out = []
    for u, ts in events.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((u, start, prev, n))
    return out


def _floor(t, minutes):
    secs = (t - EPOCH).total_seconds()
    step = minutes * 60
    return EPOCH + dt.timedelta(seconds=(secs // step) * step)


def card_case_bursts(records):
    acc = defaultdict(int)
    for r, obj, et, routes in parsed(records):
        if "review_cases" not in routes:
            continue
        t = token(leaf(obj, "entity", "id"))
        if t is None:
            continue
        last = _floor(r["timestamp"], 10)
        for k in range(6):
            acc[(t, last - dt.timedelta(minutes=10 * k))] += 1
    return [(t, w, w + dt.timedelta(hours=1), n) for (t, w), n in acc.items() if n >= 3]


def hourly_event_rates(records):
    acc = defaultdict(int)
    for r, obj, et, routes in parsed(records):
        for route in routes:
            acc[(r["topic"], route, _floor(r["timestamp"], 60))] += 1
    return [(*k, v) for k, v in acc.items()]


def card_account_clusters(records):
    edges = set()
    for r, obj, et, routes in parsed(records):
        if "review_cases" not in routes:
            continue
        t = token(leaf(obj, "entity", "id"))
        a = leaf(obj, "originatingEvent", "accountNumber")
        if t is not None and a is not None:
            edges.add((t, a))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for t, a in edges:
        parent[find(("c", t))] = find(("a", a))
    comps = defaultdict(set)
    for t, a in edges:
        comps[find(("c", t))].update({("c", t), ("a", a)})
    out = []
    for nodes in comps.values():
        cards = sorted((n[1] for n in nodes if n[0] == "c"), key=lambda s: s.encode())
        accounts = [n for n in nodes if n[0] == "a"]
        for c in cards:
            out.append((c, cards[0], len(cards), len(accounts)))
    return out


def event_type_inventory(records):
    acc = {}
    for r, obj, et, routes in parsed(records):
        a = acc.setdefault(et, [0, r["timestamp"], r["timestamp"], sorted(routes)])
        a[0] += 1
        a[1] = min(a[1], r["timestamp"])
        a[2] = max(a[2], r["timestamp"])
    return [(et, *a) for et, a in acc.items()]


def normalize_timestamps(records):
    out = []
    for r, obj, et, routes in parsed(records):
        raw = leaf(obj, "timestamp")
        if raw is not None:
            out.append((r["topic"], r["partition"], r["offset"], raw, norm_time(raw)))
    return out


def derive_topic_date(records):
    return [
        (r["topic"], r["partition"], r["offset"], date_rule(str(r["ms"])), date_rule(leaf(obj, "timestamp")))
        for r, obj, et, routes in parsed(records)
    ]


def late_record_placement(records):
    acc = {}
    for r, obj, et, routes in parsed(records):
        if et is None:
            continue
        n = norm_time(leaf(obj, "timestamp"))
        head = None if n is None else n[:10]
        try:
            pd_ = dt.date.fromisoformat(head) if head and re.fullmatch(r"\d{4}-\d{2}-\d{2}", head) else None
        except ValueError:
            pd_ = None
        td = record_date(r)
        if pd_ is None or head >= td:
            continue
        a = acc.setdefault((r["topic"], td, head), [0, 0])
        a[0] += 1
        a[1] = max(a[1], (dt.date.fromisoformat(td) - pd_).days)
    return [(*k, *v) for k, v in acc.items()]


# -- more jobs ---------------------------------------------------------------------

def flatten(records, table, spec):
    """Rows of a typed table (all records, copies kept), from the declared leaf paths."""
    out = []
    for r in records:
        obj = lenient_object(r["value"])
        et = leaf(obj, "eventType")
        if table not in routes_of(et):
            continue
        row = [r["topic"]]
        for lf in spec.leaves:
            if lf.dtype.startswith("decimal"):
                row.append(amount(obj, lf.path[-1]))
                continue
            v = leaf(obj, *lf.path)
            if lf.via == "token":
                v = token(v)
            elif lf.via == "time":
                v = norm_time(v)
            row.append(v)
        ms = str(r["ms"])
        row += [str(r["offset"]), norm_time(ms), date_rule(ms)]
        out.append(tuple(row))
    return out


def tokenize_cards(records):
    ids = set()
    for r in records:
        obj = lenient_object(r["value"])
        routes = routes_of(leaf(obj, "eventType"))
        if "closed" in routes:
            ids.add(leaf(obj, "tid", "id"))
        if "review" in routes:
            ids.add(leaf(obj, "entity", "id"))
    return [(i, token(i)) for i in ids if i is not None]


def derive_event_date(records):
    out = []
    for r, obj, et, routes in parsed(records):
        raw = leaf(obj, "timestamp")
        ed = " " if raw is None else (raw[:10] if len(raw) >= 10 else None)
        out.append((r["topic"], r["partition"], r["offset"], raw, ed))
    return out


def unparseable_timestamps(records):
    out = []
    for r, obj, et, routes in parsed(records):
        if et is None:
            continue
        fields = [("timestamp", leaf(obj, "timestamp"))]
        if "review_cases" in routes:
            fields += [
                ("originatingEvent.eventTime", leaf(obj, "originatingEvent", "eventTime")),
                ("originatingEvent._metadata.receivedTime", leaf(obj, "originatingEvent", "_metadata", "receivedTime")),
            ]
        for name, raw in fields:
            if raw is not None and norm_time(raw) is None:
                out.append((r["topic"], r["partition"], r["offset"], name, raw))
    return out


def amount_parse_audit(records):
    out = []
    for r, obj, et, routes in parsed(records):
        if "review_cases" not in routes:
            continue
        oe = obj.get("originatingEvent")
        ia = oe.get("internalAmount") if isinstance(oe, dict) else None
        for name, member in (("value", "value"), ("base_value", "baseValue")):
            v = ia.get(member) if isinstance(ia, dict) else None
            if v is None:
                out.append((r["topic"], r["partition"], r["offset"], name, "absent", None))
                continue
            try:
                x = v if isinstance(v, decimal.Decimal) else decimal.Decimal(v) if isinstance(v, str) else None
            except decimal.InvalidOperation:
                x = None
            if x is None or not x.is_finite():
                out.append((r["topic"], r["partition"], r["offset"], name, "not_numeric", None))
                continue
            q = x.quantize(decimal.Decimal("0.00000001"), rounding=decimal.ROUND_HALF_UP)
            if abs(q) >= 10000:
                status, value = "out_of_range", None
            else:
                status, value = ("rounded" if q != x else "exact"), q
            out.append((r["topic"], r["partition"], r["offset"], name, status, value))
    return out


DECLARED = {
    "closed": ["tid", "timestamp", "eventType"],
    "default": ["incidentListId", "eventType", "timestamp", "parentACGIdentifier", "tenantIdentifier",
                "username", "acgAlias", "sandboxId", "tenant"],
    "review": ["financialValue", "durationInSeconds", "originalEventTypes", "rules", "eventType",
               "modelOutputs", "tags", "riskReasons", "comment", "reviewStatus", "incidentListId", "user",
               "entity", "timestamp"],
}
DECLARED["review_cases"] = [m for m in DECLARED["review"] if m != "originalEventTypes"] + [
    "severity", "score", "originatingEvent", "originalEventType"] + ["originatingEvent." + m for m in (
    "eventId", "schemaVersion", "bin", "cardType", "merchant", "networkDecline", "eventType", "mcc",
    "accountNumber", "transactionId", "expDate", "mop", "transactionType", "tenantHierarchy",
    "issuerCountryId", "processedTransactionId", "eventTime", "tenantId", "internalAmount", "_metadata")]


def schema_drift_keys(records):
    acc = defaultdict(int)
    for r, obj, et, routes in parsed(records):
        if obj is None:
            continue
        members = set(obj.keys())
        oe = obj.get("originatingEvent")
        if isinstance(oe, dict):
            members |= {"originatingEvent." + k for k in oe}
        for route in routes:
            if route == "unroutable":
                continue
            for m in members - set(DECLARED[route]):
                acc[(route, m)] += 1
    return [(*k, v) for k, v in acc.items()]


def route_preview(records, n=20):
    rows = []
    for r in records:
        obj = lenient_object(r["value"])
        et = leaf(obj, "eventType")
        routes = routes_of(et)
        if "closed" in routes:
            rows.append((r["topic"], "closed", r["partition"], r["offset"], et, token(leaf(obj, "tid", "id")), None))
        if "review" in routes:
            rows.append((r["topic"], "review", r["partition"], r["offset"], et, None, r["value"].decode("utf-8", "replace")))
    out = []
    for key in {(t, p) for t, p, *_ in rows}:
        chosen = sorted((x for x in rows if (x[0], x[1]) == key), key=lambda x: (x[3], x[2]))[:n]
        out += [(t, p, i, part, off, et, tok, pay) for i, (t, p, part, off, et, tok, pay) in enumerate(chosen, 1)]
    return out


def review_state_upsert(records):
    acc = {}
    for r, obj, et, routes in parsed(records):
        if "review" not in routes:
            continue
        il, tok = leaf(obj, "incidentListId"), token(leaf(obj, "entity", "id"))
        if il is None or tok is None:
            continue
        order = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        a = acc.setdefault((il, tok), [None, None, 0])
        if a[0] is None or order > a[0]:
            a[0] = order
            a[1] = (leaf(obj, "reviewStatus"), leaf(obj, "user"), et)
        a[2] += 1
    return [(il, tok, *a[1], a[0][0], a[2]) for (il, tok), a in acc.items()]


def failed_login_windows(records):
    acc = defaultdict(int)
    for r, obj, et, routes in parsed(records):
        if "default" in routes and et == "loginFailed":
            u = leaf(obj, "username")
            if u is not None:
                acc[(u, _floor(r["timestamp"], 10))] += 1
    return [(u, w, w + dt.timedelta(minutes=10), n) for (u, w), n in acc.items() if n >= 3]


def streaming_route_counts(records):
    acc = defaultdict(int)
    for r, obj, et, routes in parsed(records):
        for route in routes:
            acc[(r["topic"], record_date(r), route)] += 1
    return [(*k, v) for k, v in acc.items()]


def unroutable_quarantine(records):
    out = []
    for r in distinct(records):
        obj = lenient_object(r["value"])
        if leaf(obj, "eventType") is not None:
            continue
        v = r["value"]
        reason = ("null_value" if v is None else "empty_value" if len(v) == 0
                  else "not_object" if obj is None else "no_event_type")
        out.append((r["topic"], r["partition"], r["offset"], reason,
                    None if v is None else v.decode("utf-8", "replace"), record_date(r)))
    return out


def route_fanout(records):
    return [(r["topic"], r["partition"], r["offset"], route)
            for r in records for route in routes_of(event_type(r))]


def event_type_extract(records):
    return [(r["topic"], r["partition"], r["offset"], event_type(r)) for r in records]


def route_rows(records, name):
    return [(r["topic"], r["partition"], r["offset"], r["value"].decode("utf-8", "replace"), str(r["ms"]), event_type(r))
            for r in records if name in routes_of(event_type(r))]


def masked_review_cases(records, spec, dropped=("entity_id", "oe_account_number", "oe_exp_date")):
    keep = [i for i, c in enumerate(["topic", *spec.columns]) if c not in dropped]
    return [tuple(row[i] for i in keep) for row in flatten(distinct(records), "review_cases", spec)]


def raw_archive_distinct(records, topics):
    return [(r["topic"], None if r["value"] is None else r["value"].decode("utf-8", "replace"),
             str(r["offset"]), fmt_ms(r["ms"]), fmt_ms(r["ms"])[:10])
            for r in distinct(records) if r["topic"] in topics]


def lake_counts(records, topics):
    acc = defaultdict(int)
    for r, obj, et, routes in parsed([x for x in records if x["topic"] in topics]):
        acc[(r["topic"], "archive", record_date(r))] += 1
        for route in routes:
            if route != "unroutable":
                acc[(r["topic"], route, record_date(r))] += 1
    return [(*k, v) for k, v in acc.items()]


def committed_starts(folder, group):
    commits = pq.read_table(f"{folder}/committed_offsets.parquet").to_pylist()
    parts = pq.read_table(f"{folder}/partition_offsets.parquet").to_pylist()
    latest = {}
    for c in commits:
        if c["group_id"] != group:
            continue
        k = (c["topic"], c["partition"])
        if k not in latest or (c["committed_at"], c["next_offset"]) > latest[k]:
            latest[k] = (c["committed_at"], c["next_offset"])
    starts = {(p["topic"], p["partition"]): p["earliest_offset"] for p in parts}
    starts.update({k: v[1] for k, v in latest.items()})
    return starts


def token_collisions(records):
    groups = defaultdict(set)
    for card, tok in tokenize_cards(records):
        groups[tok].add(card)
    out = []
    for tok, ids in groups.items():
        if len(ids) > 1:
            stripped = {i.strip(BLANKS) for i in ids}
            out.append((tok, sorted(ids, key=lambda s: s.encode()), len(stripped), len(stripped) > 1))
    return out


def open_case_backlog(records):
    day = lambda r: dt.date.fromisoformat(record_date(r))
    cases, closures = [], defaultdict(list)
    for r, obj, et, routes in parsed(records):
        if "review_cases" in routes and (tok := token(leaf(obj, "entity", "id"))) is not None:
            cases.append((r, tok))
        if "closed" in routes and (tok := token(leaf(obj, "tid", "id"))) is not None:
            closures[tok].append(r)
    end = max(day(r) for r in records)
    spans = defaultdict(list)
    for r, tok in cases:
        later = [c for c in closures[tok] if c["timestamp"] >= r["timestamp"]]
        closed = day(min(later, key=lambda c: c["timestamp"])) if later else None
        spans[r["topic"]].append((day(r), closed))
    out = []
    for topic, rows in spans.items():
        at = min(o for o, _ in rows)
        while at <= end:
            still = [o for o, c in rows if o <= at and (c is None or c > at)]
            opened, closed = sum(o == at for o, _ in rows), sum(c == at for _, c in rows)
            out.append((topic, at, opened, closed, len(still), min(still, default=None)))
            at += dt.timedelta(days=1)
    return out


def rule_effectiveness(records):
    decided = []
    for r, obj, et, routes in parsed(records):
        status = (leaf(obj, "reviewStatus") or "").strip().lower()
        if "review_cases" in routes and status in ("risk", "no-risk"):
            try:
                rules = json.loads(leaf(obj, "rules") or "null")
            except ValueError:
                rules = None
            names = {e for e in rules if isinstance(e, str)} if isinstance(rules, list) else set()
            decided.append((status == "risk", names))
    share = sum(risk for risk, _ in decided) / len(decided) if decided else 0
    out = []
    for rule in set().union(*(names for _, names in decided)):
        risks = [risk for risk, names in decided if rule in names]
        precision = sum(risks) / len(risks)
        only = sum(risk and names == {rule} for risk, names in decided)
        out.append((rule, len(risks), sum(risks), precision, precision / share if share else None, only))
    return out


def _cases(records):
    """Review cases as (record, payload, card token, risky or not or undecided)."""
    for r, obj, et, routes in parsed(records):
        if "review_cases" in routes:
            status = (leaf(obj, "reviewStatus") or "").strip().lower()
            yield r, obj, token(leaf(obj, "entity", "id")), {"risk": True, "no-risk": False}.get(status)


def case_risk_features(records):
    cases = [
        (r, card, leaf(obj, "originatingEvent", "merchant", "merchantId"), leaf(obj, "entity", "tenant"), risky)
        for r, obj, card, risky in _cases(records)
    ]
    by = [defaultdict(list) for _ in range(3)]
    for r, *values, risky in cases:
        for found, value in zip(by, values):
            found[value].append((r["timestamp"], risky))
    out = []
    for r, *values, risky in cases:
        t = r["timestamp"]
        cards, merchants, tenants = (
            [] if value is None else [(t - at, outcome) for at, outcome in found[value] if at < t] for found, value in zip(by, values)
        )
        row = [r["topic"], r["partition"], r["offset"], risky, len(cards), sum(age <= dt.timedelta(days=1) for age, _ in cards)]
        for earlier in (merchants, tenants):
            row += [sum(outcome is not None for _, outcome in earlier), sum(outcome is True for _, outcome in earlier)]
        out.append(tuple(row))
    return out


def score_cutoffs(records):
    found = defaultdict(list)
    for _, obj, _, risky in _cases(records):
        if risky is None:
            continue
        models = obj.get("modelOutputs")
        members = {f"modelOutputs.{name}": value for name, value in models.items()} if isinstance(models, dict) else {}
        for name, value in {"score": obj.get("score"), **members}.items():
            if isinstance(value, str) and re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value):
                value = decimal.Decimal(value)
            if isinstance(value, decimal.Decimal):
                found[name].append((float(value), risky))
    out = []
    for name, cases in found.items():
        risks = sum(risky for _, risky in cases)
        for cutoff in {value for value, _ in cases}:
            raised = [risky for value, risky in cases if value >= cutoff]
            out.append((name, cutoff, len(raised), sum(raised), sum(raised) / len(raised), sum(raised) / risks if risks else None))
    return out


def card_compromise_points(records):
    cases = [(r["timestamp"], card, leaf(obj, "originatingEvent", "merchant", "merchantId"), risky) for r, obj, card, risky in _cases(records)]
    turned, visits = {}, {}
    for at, card, _, risky in cases:
        if card is not None and risky:
            turned[card] = min(at, turned.get(card, at))
    for at, card, merchant, _ in cases:
        if card is not None and merchant is not None and (card not in turned or at < turned[card]):
            visits[merchant, card] = max(at, visits.get((merchant, card), at))
    per = defaultdict(list)
    for (merchant, card), at in visits.items():
        per[merchant].append(card in turned and turned[card] - at <= dt.timedelta(days=30))
    overall = sum(map(sum, per.values())) / len(visits) if visits else 0
    return [(m, len(f), sum(f), sum(f) / len(f), sum(f) / len(f) / overall if overall else None) for m, f in per.items()]


def card_status_history(records):
    by_card = defaultdict(list)
    for r, obj, et, routes in parsed(records):
        card = token(leaf(obj, "entity", "id"))
        if "review" in routes and card is not None:
            status = (leaf(obj, "reviewStatus") or "").strip().lower() or "unknown"
            by_card[card].append((r["timestamp"], r["topic"], r["partition"], r["offset"], status))
    out = []
    for card, rows in by_card.items():
        last = {row[0]: row[-1] for row in sorted(rows)}
        starts = []
        for at, status in last.items():
            if not starts or starts[-1][1] != status:
                starts.append((at, status))
        for (at, status), (end, _) in zip(starts, [*starts[1:], (None, None)]):
            out.append((card, status, at, end, sum(at <= row[0] and (end is None or row[0] < end) for row in rows)))
    return out


def card_case_file(records, topics, cards):
    asked = defaultdict(set)
    for card in cards:
        asked[token(card)].add(card)
    out = []
    for r, obj, et, routes in parsed(records):
        for table, path in (("closed", "tid"), ("review", "entity"), ("review_cases", "entity")):
            if r["topic"] in topics and table in routes:
                review = (None, None) if table == "closed" else (leaf(obj, "reviewStatus"), leaf(obj, "user"))
                row = (r["topic"], table, et, *review, norm_time(leaf(obj, "timestamp")), str(r["offset"]), fmt_ms(r["ms"]), record_date(r))
                out += [(card, *row) for card in asked.get(token(leaf(obj, path, "id")), ())]
    return out
