"""A plain-Python model of what each job returns, for brute-force comparison.

It reads rows with Python's own JSON parser and walks them with dicts and
lists, one row at a time, so it shares no logic with the Spark jobs. It is
only meant for the small tables of the tests.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

LANGS = ("en", "zh")
SITES = tuple(f"{lang}wiki" for lang in LANGS)
INT_TEXT = re.compile(r"[+-]?[0-9]+")
WS = re.compile(r"[ \t\r\n]*")
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1


def loads(text):
    """(ok, value): Python's strict reading of one JSON text."""
    try:
        return True, json.loads(text)
    except (ValueError, RecursionError):
        return False, None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def text_of(v):
    """Text of a JSON scalar as the jobs print it."""
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer() and abs(v) < 1e15:
        return str(int(v))
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


# ---- pages -----------------------------------------------------------------


def classify_page(line):
    """(status, wid, title, links_ok, targets) of one page line."""
    if WS.fullmatch(line):
        return "blank", 0, "xxx", None, []
    ok, v = loads(line)
    if not ok:
        return "broken", None, None, None, None
    if isinstance(v, dict) and "wid" in v and v["wid"] is not None:
        w = v["wid"]
        if is_int(w) and LONG_MIN <= w <= LONG_MAX:
            wid = w
        elif isinstance(w, str) and INT_TEXT.fullmatch(w) and LONG_MIN <= int(w) <= LONG_MAX:
            wid = int(w)
        else:
            return "bad_wid", None, None, None, None
    else:
        wid = 0
    if not isinstance(v, dict):
        return "not_object", 0, "xxx", None, []
    t = v.get("title")
    title = "xxx" if t is None else text_of(t)
    links = v.get("links")
    targets = []
    links_ok = True
    if "links" in v and not isinstance(links, list):
        links_ok = False
    if isinstance(links, list):
        for e in links:
            if isinstance(e, dict) and e.get("id") is not None:
                targets.append(text_of(e["id"]))
            else:
                targets.append("x")
                links_ok = False
    if v.get("wid") is None:
        status = "no_wid"
    elif t is None:
        status = "no_title"
    else:
        status = "ok"
    return status, wid, title, links_ok, targets


def pages(page_lines):
    """Readable pages: dicts with line_id, dump_file, wid, title, targets."""
    out = []
    for r in page_lines:
        status, wid, title, _ok, targets = classify_page(r["line"])
        if status in ("broken", "bad_wid"):
            continue
        out.append(
            dict(line_id=r["line_id"], dump_file=r["dump_file"], wid=wid, title=title, targets=targets)
        )
    return out


def validate_page_dump(page_lines):
    return [
        (r["line_id"], r["dump_file"], s, ok)
        for r in page_lines
        for s, _w, _t, ok, _x in [classify_page(r["line"])]
    ]


def title_index(ps):
    best = {}
    for p in ps:
        if p["title"] not in best or p["line_id"] > best[p["title"]][0]:
            best[p["title"]] = (p["line_id"], p["wid"])
    return {t: w for t, (_l, w) in best.items()}


def links(ps):
    return [(p["line_id"], i, p["wid"], t) for p in ps for i, t in enumerate(p["targets"])]


def edges(ps):
    idx = title_index(ps)
    return [(l, i, w, idx.get(t, 0)) for l, i, w, t in links(ps)]


def pagerank(edge_list, tol=0.01):
    """(weights, rounds) by the delta recurrence."""
    out = Counter(s for s, _d in edge_list)
    verts = {s for s, _ in edge_list} | {d for _, d in edge_list}
    delta = {v: 0.15 for v in verts}
    raw = dict(delta)
    rounds = []

    def record(k, d):
        fwd = sum(1 for u, x in d.items() if x > tol and out[u] > 0)
        rounds.append((k, sum(1 for x in d.values() if x > 0), fwd, sum(d.values())))
        return fwd

    k = 0
    fwd = record(0, delta)
    while fwd:
        nd = defaultdict(float)
        for s, d in edge_list:
            if delta.get(s, 0) > tol:
                nd[d] += 0.85 * delta[s] / out[s]
        delta = dict(nd)
        for u, x in delta.items():
            raw[u] += x
        k += 1
        fwd = record(k, delta)
    total = sum(raw.values())
    return {v: raw[v] * len(verts) / total for v in verts}, rounds


def rank_pages(ps, weights):
    return [(p["line_id"], p["wid"], p["title"], weights.get(p["wid"], 0.15)) for p in ps]


# ---- entities ----------------------------------------------------------------


def classify_entity(line):
    """(status, entity or None)."""
    if line in ("[", "]"):
        return "frame", None
    text = line[:-1] if line.endswith(",") else line
    if text == "":
        return "blank", None
    ok, v = loads(text)
    if not ok:
        return "broken", None
    if not isinstance(v, dict):
        return "not_object", {}
    t = v.get("type")
    if not isinstance(t, str):
        return "no_type", v
    if t in ("item", "property"):
        return t, v
    return "other", v


def entities(entity_lines):
    out = []
    for r in sorted(entity_lines, key=lambda r: r["line_id"]):
        s, v = classify_entity(r["line"])
        if s in ("frame", "blank", "broken"):
            continue
        out.append(dict(line_id=r["line_id"], entity=v))
    return out


def str_or_none(v):
    return v if isinstance(v, str) else None


def enwiki_title(e, site="enwiki"):
    sl = e.get("sitelinks")
    if isinstance(sl, dict) and isinstance(sl.get(site), dict):
        return str_or_none(sl[site].get("title"))
    return None


def scan_entity_dump(es):
    out = []
    for r in es:
        e = r["entity"]
        claims = e.get("claims")
        lr = e.get("lastrevid")
        out.append(
            (
                r["line_id"],
                str_or_none(e.get("id")),
                str_or_none(e.get("type")),
                len(claims) if isinstance(claims, dict) else 0,
                lr if is_int(lr) else None,
            )
        )
    return out


def clean(e, langs=LANGS):
    out = dict(e)
    for f in ("labels", "descriptions", "aliases"):
        m = e.get(f)
        out[f] = {k: v for k, v in m.items() if k in langs} if isinstance(m, dict) else {}
    m = e.get("sitelinks")
    sites = [f"{lang}wiki" for lang in langs]
    out["sitelinks"] = {k: v for k, v in m.items() if k in sites} if isinstance(m, dict) else {}
    return out


def relationships_of(e):
    src = e.get("id")
    src = "00" if src is None else text_of(src)
    claims = e.get("claims")
    out = []
    if not isinstance(claims, dict):
        return out
    for stmts in claims.values():
        if not isinstance(stmts, list):
            continue
        for s in stmts:
            if not isinstance(s, dict) or not isinstance(s.get("mainsnak"), dict):
                continue
            snak = s["mainsnak"]
            dv = snak.get("datavalue")
            if not isinstance(dv, dict) or not isinstance(dv.get("value"), dict):
                continue
            val = dv["value"]
            if val.get("entity-type") != "item":
                continue
            nid = val.get("numeric-id")
            prop = snak.get("property")
            out.append(
                (src, "Q" + ("0" if nid is None else text_of(nid)), "" if prop is None else text_of(prop))
            )
    return out


def relationships(es):
    return [r for x in es if x["entity"].get("type") == "item" for r in relationships_of(x["entity"])]


def item_title_keys(es):
    out = []
    for x in es:
        e = x["entity"]
        if e.get("type") == "item":
            t = enwiki_title(e)
            if t is not None:
                out.append((x["line_id"], str_or_none(e.get("id")), t))
    return out


def property_records(es):
    return [
        (str_or_none(x["entity"].get("id")), str_or_none(x["entity"].get("datatype")), clean(x["entity"]))
        for x in es
        if x["entity"].get("type") == "property"
    ]


def item_records(ps, weights, es):
    by_title = defaultdict(list)
    for x in es:
        e = x["entity"]
        if e.get("type") == "item":
            t = enwiki_title(e)
            if t is not None:
                by_title[t].append(clean(e))
    out = []
    for _l, wid, title, weight in rank_pages(ps, weights):
        for item in by_title.get(title, []):
            rec = {"wid": wid, "title": title, "weight": weight}
            rec.update(item)
            out.append((str_or_none(item.get("id")), wid, title, weight, rec))
    return out


# ---- feed ----------------------------------------------------------------------


def distinct_messages(feed_rows):
    seen = {}
    copies = Counter()
    for r in feed_rows:
        k = (r["partition_no"], r["msg_offset"])
        copies[k] += 1
        seen[k] = r
    return seen, copies


def current_entities(entity_lines, feed_rows):
    """id -> (type, lastrevid, origin, line_id, entity)."""
    base = {}
    for x in entities(entity_lines):
        e = x["entity"]
        i = e.get("id")
        if not isinstance(i, str):
            continue
        lr = e.get("lastrevid") if is_int(e.get("lastrevid")) else None
        key = (LONG_MIN if lr is None else lr, x["line_id"])
        if i not in base or key > base[i][0]:
            base[i] = (key, (str_or_none(e.get("type")), lr, "dump", x["line_id"], e))
    msgs, _ = distinct_messages(feed_rows)
    best = {}
    for (p, o), r in msgs.items():
        val, key = r["msg_value"], r["msg_key"]
        if val is None:
            if key is None:
                continue
            rank = (r["msg_time"], LONG_MIN, p, o)
            cand = (key, None)
        else:
            ok, e = loads(val)
            if not ok or not isinstance(e, dict) or not isinstance(e.get("id"), str):
                continue
            lr = e.get("lastrevid") if is_int(e.get("lastrevid")) else None
            rank = (r["msg_time"], LONG_MIN + 1 if lr is None else lr, p, o)
            cand = (e["id"], (str_or_none(e.get("type")), lr, "feed", None, e))
        i = cand[0]
        if i not in best or rank > best[i][0]:
            best[i] = (rank, cand[1])
    out = {i: v for i, (_k, v) in base.items()}
    for i, (_k, v) in best.items():
        if v is None:
            out.pop(i, None)
        else:
            out[i] = v
    return out


def approx_equal(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(approx_equal(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(approx_equal(x, y, rel) for x, y in zip(a, b))
    if is_int(a) and isinstance(b, float) or isinstance(a, float) and is_int(b):
        return math.isclose(a, b, rel_tol=rel)
    return a == b
