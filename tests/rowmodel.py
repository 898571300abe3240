"""Row-by-row models of the jobs, written directly from their descriptions.

They read the same Parquet tables with pyarrow and loop over Python rows in
the order the descriptions give; the Spark jobs must produce the same rows.
They are meant for the small test tables only.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

EPOCH = dt.date(1970, 1, 1)
OFFSET_MS = 8 * 3600 * 1000
BANDS = ["18_24", "25_29", "30_34", "35_39", "40_49", "50"]


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def obj(text):
    if text is None:
        return None
    try:
        o = json.loads(text)
    except (ValueError, RecursionError):
        return None
    return o if isinstance(o, dict) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def money(v):
    if v is None:
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def local_date(ms: int) -> dt.date:
    return EPOCH + dt.timedelta(days=(ms + OFFSET_MS) // 86_400_000)


def local_hour(ms: int) -> int:
    return ((ms + OFFSET_MS) // 3_600_000) % 24


def unique_changes(folder: str) -> list[dict]:
    seen, out = set(), []
    for r in rows(folder, "db_changes"):
        if r["change_seq"] in seen:
            continue
        seen.add(r["change_seq"])
        out.append(r)
    return out


def table_changes(folder, table, ops=("r", "c", "u"), key="id"):
    """(envelope, image) of one table: image parses, key non-empty."""
    out = []
    for r in unique_changes(folder):
        if (r["source"] or {}).get("table") != table:
            continue
        if ops is not None and r["op"] not in ops:
            continue
        img = obj(r["before"] if r["op"] == "d" else r["after"])
        if img is None:
            continue
        if key is not None and text(img.get(key)) in (None, ""):
            continue
        out.append((r, img))
    return out


def score(weights, rate):
    return tuple(
        (Decimal(str(w)) * Decimal(str(rate))).quantize(Decimal("0.001"), ROUND_HALF_UP)
        for w in weights
    )


# ---------------------------------------------------------------- app log

def classify(payload):
    """(status, parsed object, ts) of a log line."""
    if payload is None:
        return "null_payload", None, None
    o = obj(payload)
    if o is None:
        return "not_object", None, None
    if not isinstance(o.get("common"), dict):
        return "no_common", o, None
    if "ts" not in o:
        return "no_ts", o, None
    ts = o["ts"]
    if isinstance(ts, bool):
        return "no_ts", o, None
    if isinstance(ts, (int, float)):
        return "clean", o, int(ts)
    if isinstance(ts, str) and re.fullmatch(r"[0-9]+", ts):
        return "clean", o, int(ts)
    return "no_ts", o, None


def clean_lines(folder):
    out = []
    for r in rows(folder, "app_log"):
        status, o, ts = classify(r["payload"])
        if status == "clean":
            out.append((r, o, ts))
    return out


def log_split(folder):
    lines = sorted(rows(folder, "app_log"), key=lambda r: r["log_offset"])
    parsed = [(r, *classify(r["payload"])) for r in lines if r["payload"] is not None]
    clean = [(r, o, ts) for r, s, o, ts in parsed if s == "clean"]
    anchor = {}
    for r, o, ts in sorted(clean, key=lambda x: (x[2], x[0]["log_offset"])):
        mid = text(o["common"].get("mid"))
        if mid is None or mid in anchor:
            continue
        d = local_date(ts)
        anchor[mid] = d if text(o["common"].get("is_new")) == "1" else d - dt.timedelta(days=1)
    out = []
    for r, status, o, ts in parsed:
        off = r["log_offset"]
        if status != "clean":
            out.append(("dirty", off, None, None, None, None, None, None))
            continue
        c = o["common"]
        mid, uid, is_new = text(c.get("mid")), text(c.get("uid")), text(c.get("is_new"))
        if is_new == "1" and mid in anchor and local_date(ts) != anchor[mid]:
            is_new = "0"
        page = o.get("page") if isinstance(o.get("page"), dict) else {}
        page_id = text(page.get("page_id"))
        base = (mid, uid, is_new, page_id)
        if o.get("err") is not None:
            out.append(("err", off, None, *base, ts))
        if o.get("start") is not None:
            out.append(("start", off, None, *base, ts))
            continue
        out.append(("page", off, None, *base, ts))
        if isinstance(o.get("displays"), list):
            for i, _ in enumerate(o["displays"]):
                out.append(("display", off, i, *base, ts))
        if isinstance(o.get("actions"), list):
            for i, _ in enumerate(o["actions"]):
                out.append(("action", off, i, *base, None))
    return out


def log_quality_report(folder):
    first_offset = {}
    lines = rows(folder, "app_log")
    for r in lines:
        if classify(r["payload"])[0] == "clean":
            p = r["payload"]
            first_offset[p] = min(first_offset.get(p, r["log_offset"]), r["log_offset"])
    counts = defaultdict(int)
    for r in lines:
        status = classify(r["payload"])[0]
        if status == "clean" and first_offset[r["payload"]] < r["log_offset"]:
            status = "resent"
        arrived = r["arrived_at"]
        ms = int(arrived.timestamp() * 1000)
        counts[(local_date(ms).isoformat(), status)] += 1
    return [(d, s, n) for (d, s), n in counts.items()]


# ---------------------------------------------------------------- page scores

DEVICE = {"iOS": [0.7, 0.6, 0.5, 0.4, 0.3, 0.2], "Android": [0.8, 0.7, 0.6, 0.5, 0.4, 0.3]}
SEARCH = {
    "时尚与潮流": [0.9, 0.7, 0.5, 0.3, 0.2, 0.1],
    "性价比": [0.2, 0.4, 0.6, 0.7, 0.8, 0.8],
    "健康与养生": [0.1, 0.2, 0.4, 0.6, 0.8, 0.7],
    "家庭与育儿": [0.1, 0.2, 0.4, 0.6, 0.8, 0.7],
    "科技与数码": [0.8, 0.6, 0.4, 0.3, 0.2, 0.1],
    "学习与发展": [0.4, 0.5, 0.6, 0.7, 0.8, 0.7],
}


def page_events(folder):
    events = {}
    for r, o, ts in clean_lines(folder):
        if o.get("start") is not None:
            continue
        c = o["common"]
        uid = text(c.get("uid"))
        uid = "-1" if uid is None else uid
        if uid == "":
            continue
        os_ = text(c.get("os"))
        os_ = None if os_ is None else os_.split(" ", 1)[0]
        page = o.get("page") if isinstance(o.get("page"), dict) else {}
        item = text(page.get("item")) if text(page.get("item_type")) == "keyword" else None
        key = (uid, ts, os_, text(c.get("ch")), text(c.get("md")), text(c.get("ba")),
               text(c.get("ar")), text(c.get("vc")), item)
        off = r["log_offset"]
        if key not in events or off < events[key]:
            events[key] = off
    return [(k, off) for k, off in events.items()]


def theme_lookup(folder):
    c1 = {r["id"]: r["name"] for r in rows(folder, "base_category1")}
    c2 = {r["id"]: r["category1_id"] for r in rows(folder, "base_category2")}
    best = {}
    for r in rows(folder, "base_category3"):
        if r["name"] not in best or r["id"] > best[r["name"]][0]:
            best[r["name"]] = (r["id"], r["category2_id"])
    top = {}
    for name, (_id, c2id) in best.items():
        c1id = c2.get(c2id)
        if c2id in c2 and c1id in c1:
            top[name] = c1[c1id]
    theme = {}
    for r in rows(folder, "category_compare_dic"):
        n = r["category_name"]
        if n not in theme or r["id"] < theme[n][0]:
            theme[n] = (r["id"], r["search_category"])
    return top, {k: v[1] for k, v in theme.items()}


def page_scores(folder):
    per_uid = defaultdict(list)
    for key, off in page_events(folder):
        per_uid[key[0]].append((key, off))
    top, theme = theme_lookup(folder)
    out = []
    for uid, evs in per_uid.items():
        evs.sort(key=lambda e: (e[0][1], e[1]))
        sets = {a: set() for a in ("os", "ch", "md", "ba", "search_item")}
        pv = 0
        snap = {}
        for key, _off in evs:
            _u, ts, os_, ch, md, ba, _ar, _vc, item = key
            pv += 1
            for a, v in zip(("os", "ch", "md", "ba", "search_item"), (os_, ch, md, ba, item)):
                if v is not None:
                    sets[a].add(v)
            w = ts - ts % 120_000
            snap[w] = (pv, {a: ",".join(sorted(s)) for a, s in sets.items()}, ts)
        for w, (pv_, s, ts) in snap.items():
            judge = s["os"].split(",")[0]
            b1 = top.get(s["search_item"])
            th = theme.get(b1) if b1 is not None else None
            dev = score(DEVICE[judge], 0.10) if judge in DEVICE else (None,) * 6
            sea = score(SEARCH[th], 0.15) if th in SEARCH else (Decimal("0.000"),) * 6
            out.append((uid, w, pv_, s["os"], s["ch"], s["md"], s["ba"], s["search_item"], judge,
                        b1, th, *dev, *sea, ts))
    return out


# ---------------------------------------------------------------- order scores

SLOTS = [("凌晨", 0, 5), ("早晨", 6, 8), ("上午", 9, 11), ("中午", 12, 13),
         ("下午", 14, 17), ("晚上", 18, 21), ("夜间", 22, 23)]
TIME = {
    "凌晨": [0.2, 0.1, 0.1, 0.1, 0.1, 0.1], "早晨": [0.1, 0.1, 0.1, 0.1, 0.2, 0.3],
    "上午": [0.2, 0.2, 0.2, 0.2, 0.3, 0.4], "中午": [0.4, 0.4, 0.4, 0.4, 0.4, 0.3],
    "下午": [0.4, 0.5, 0.5, 0.5, 0.5, 0.4], "晚上": [0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "夜间": [0.9, 0.7, 0.5, 0.3, 0.2, 0.1],
}
AMOUNT = {"低价商品": [0.8, 0.6, 0.4, 0.3, 0.2, 0.1], "中价商品": [0.2, 0.4, 0.6, 0.7, 0.8, 0.7],
          "高价商品": [0.1, 0.2, 0.3, 0.4, 0.5, 0.6]}
BRAND = {"TCL": [0.2, 0.3, 0.4, 0.5, 0.6, 0.7], "苹果": [0.9, 0.8, 0.7, 0.7, 0.7, 0.5],
         "联想": [0.9, 0.8, 0.7, 0.7, 0.7, 0.5], "小米": [0.9, 0.8, 0.7, 0.7, 0.7, 0.5],
         "欧莱雅": [0.5, 0.6, 0.8, 0.8, 0.9, 0.2], "香奈儿": [0.3, 0.4, 0.6, 0.8, 0.9, 0.2]}
BRAND_OTHER = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6]
YOUNG = [0.9, 0.8, 0.6, 0.4, 0.2, 0.1]
HOME = [0.2, 0.4, 0.6, 0.8, 0.9, 0.7]
CATEGORY = {n: YOUNG for n in ("数码", "手机", "电脑办公", "个护化妆", "服饰内衣")}
CATEGORY.update({n: HOME for n in ("家居家装", "图书、音像、电子书刊", "厨具", "鞋靴", "母婴",
                                   "汽车用品", "珠宝", "家用电器")})
CATEGORY_OTHER = [0.1, 0.2, 0.4, 0.5, 0.8, 0.9]


def slot(hour):
    for name, a, b in SLOTS:
        if a <= hour <= b:
            return name
    return None


def price_range(amount, mode="standard"):
    if amount is None:
        return None
    if mode == "standard":
        return "低价商品" if amount < 1000 else "中价商品" if amount < 4000 else "高价商品"
    return "低价商品" if amount < 1000 else ("中价商品" if 1000 < amount < 4000 else "高价商品")


def named_scores(name, table, other, rate):
    if name is None or name == "":
        return (None,) * 6
    return score(table.get(name, other), rate)


def first_pairs(folder):
    heads = [(e, i) for e, i in table_changes(folder, "order_info")]
    lines = [(e, i) for e, i in table_changes(folder, "order_detail")]
    by_order = defaultdict(list)
    for e, i in heads:
        by_order[text(i["id"])].append((e, i))
    best = {}
    for le, li in lines:
        for he, hi in by_order.get(text(li.get("order_id")), []):
            if abs(he["ts_ms"] - le["ts_ms"]) <= 120_000:
                k = (max(he["ts_ms"], le["ts_ms"]), he["change_seq"], le["change_seq"])
                lid = text(li["id"])
                if lid not in best or k < best[lid][0]:
                    best[lid] = (k, he, hi, le, li)
    return best


def snapshot_catalog(folder):
    sku = {r["id"]: r for r in rows(folder, "sku_info")}
    tm = {r["id"]: r["tm_name"] for r in rows(folder, "base_trademark")}
    c1 = {r["id"]: r["name"] for r in rows(folder, "base_category1")}
    c2 = {r["id"]: r["category1_id"] for r in rows(folder, "base_category2")}
    c3 = {r["id"]: r["category2_id"] for r in rows(folder, "base_category3")}

    def b1(c3id):
        c2id = c3.get(c3id)
        c1id = c2.get(c2id) if c3id in c3 else None
        return c1.get(c1id) if (c2id in c2 and c1id in c1) else None

    def lookup(sku_id):
        try:
            s = sku.get(int(sku_id))
        except (TypeError, ValueError):
            s = None
        if s is None:
            return None, None, None, None
        return (text(s["tm_id"]), text(s["category3_id"]), tm.get(s["tm_id"]),
                b1(s["category3_id"]))
    return lookup


def order_scores(folder, catalog=None, mode="standard", price_field="original_total_amount"):
    catalog = catalog or snapshot_catalog(folder)
    out = []
    for lid, (_k, he, hi, le, li) in first_pairs(folder).items():
        tm_id, c3id, tm_name, b1 = catalog(text(li.get("sku_id")))
        ct = hi.get("create_time")
        ct = int(ct) if ct is not None else None
        create_date = local_date(ct).isoformat() if ct is not None else None
        period = slot(local_hour(ct)) if ct is not None else None
        pr = price_range(money(hi.get(price_field)), mode)
        out.append((
            text(hi["id"]), text(hi.get("user_id")), money(hi.get("total_amount")),
            money(hi.get("original_total_amount")), ct, create_date, pr, period, he["ts_ms"],
            lid, text(li.get("sku_id")), text(li.get("sku_name")), tm_id, tm_name, c3id, b1,
            *(score(TIME[period], 0.10) if period else (None,) * 6),
            *(score(AMOUNT[pr], 0.15) if pr else (None,) * 6),
            *named_scores(tm_name, BRAND, BRAND_OTHER, 0.20),
            *named_scores(b1, CATEGORY, CATEGORY_OTHER, 0.30),
        ))
    return out


# ---------------------------------------------------------------- profiles

ZODIAC = [("摩羯座", 119), ("水瓶座", 218), ("双鱼座", 320), ("白羊座", 419), ("金牛座", 520),
          ("双子座", 621), ("巨蟹座", 722), ("狮子座", 822), ("处女座", 922), ("天秤座", 1023),
          ("天蝎座", 1122), ("射手座", 1221)]


def demographics(days, as_of=dt.date(2026, 3, 30)):
    if days is None:
        return None, None, None, None
    try:
        bd = EPOCH + dt.timedelta(days=int(days))
    except (TypeError, ValueError):
        return None, None, None, None
    diff = (as_of.year * 10000 + as_of.month * 100 + as_of.day) - (
        bd.year * 10000 + bd.month * 100 + bd.day)
    age = abs(diff) // 10000 * (1 if diff >= 0 else -1)
    md = bd.month * 100 + bd.day
    sign = next((s for s, last in ZODIAC if md <= last), "摩羯座")
    return bd, age, bd.year // 10 * 10, sign


def profiles(folder):
    users = table_changes(folder, "user_info")
    body = table_changes(folder, "user_info_sup_msg", key="uid")
    by_uid = defaultdict(list)
    for e, i in body:
        by_uid[text(i["uid"])].append((e, i))
    out = []
    for ue, ui in users:
        uid = text(ui["id"])
        for be, bi in by_uid.get(uid, []):
            if abs(be["ts_ms"] - ue["ts_ms"]) <= 300_000:
                g = text(ui.get("gender"))
                out.append((
                    uid, text(ui.get("name")), text(ui.get("user_level")),
                    text(ui.get("login_name")), text(ui.get("phone_num")), text(ui.get("email")),
                    "home" if g is None else g, *demographics(ui.get("birthday")),
                    text(bi.get("height")), text(bi.get("unit_height")), text(bi.get("weight")),
                    text(bi.get("unit_weight")), ue["ts_ms"],
                ))
    return out


# ---------------------------------------------------------------- labels

def labels(folder):
    pages = page_scores(folder)
    orders = order_scores(folder)
    profs = profiles(folder)
    o_by_uid = defaultdict(list)
    for o in orders:
        o_by_uid[o[1]].append(o)
    u_by_uid = defaultdict(list)
    for u in profs:
        u_by_uid[u[0]].append(u)
    out = []
    for p in pages:
        uid, p_ts = p[0], p[-1]
        dev, sea = p[11:17], p[17:23]
        for o in o_by_uid.get(uid, []):
            if abs(o[8] - p_ts) > 5 * 86_400_000:
                continue
            facs = [dev, sea, o[16:22], o[22:28], o[28:34], o[34:40]]
            sums = [sum(int((f[i] or 0) * 1000) for f in facs) for i in range(6)]
            level = BANDS[sums.index(max(sums))]
            for u in u_by_uid.get(uid, []):
                if abs(u[-1] - p_ts) <= 5 * 86_400_000:
                    out.append((uid, p_ts, o[9], level, *u[1:]))
    return out


def latest_labels(folder):
    best = {}
    for r in labels(folder):
        uid, p_ts, odid, level, ts = r[0], r[1], r[2], r[3], r[-1]
        k = (p_ts, int(odid), ts)
        if uid not in best or k > best[uid][0]:
            best[uid] = (k, level)
    return [(uid, level, k[0]) for uid, (k, level) in best.items()]


# ---------------------------------------------------------------- dimensions

def fold(changes, fields):
    """changes: (order, op, key, image dict) -> {key: {field: value}}."""
    state = {}
    for _order, op, key, img in sorted(changes, key=lambda c: c[0]):
        if op == "d":
            state.pop(key, None)
            continue
        cur = state.setdefault(key, {"__last": None})
        for f in fields:
            v = img.get(f)
            if v is not None and text(v) != "":
                cur[f] = text(v)
        cur["__last"] = _order
    return state


def dimension_upsert(folder):
    ch = [((e["ts_ms"], e["change_seq"]), e["op"], text(i["id"]), i)
          for e, i in table_changes(folder, "sku_info", ops=None)]
    fields = ["spu_id", "price", "tm_id", "category3_id", "sku_name", "is_sale"]
    out = []
    for key, cur in fold(ch, fields).items():
        def num(f, cast=int):
            v = cur.get(f)
            try:
                return cast(v) if v is not None else None
            except (ValueError, InvalidOperation):
                return None
        out.append((int(key), num("spu_id"), money(cur.get("price")), num("tm_id"),
                    num("category3_id"), cur.get("sku_name"), num("is_sale"),
                    cur["__last"][0]))
    return out


def active_rules(folder, kind, key_fields):
    best = {}
    for r in rows(folder, "table_process"):
        if r["rule_kind"] != kind:
            continue
        k = tuple(r[f] for f in key_fields)
        if k not in best or r["rule_id"] > best[k]["rule_id"]:
            best[k] = r
    return {k: r for k, r in best.items() if r["op"] != "d"}


def columns(rule):
    return [c.strip() for c in rule["sink_columns"].split(",") if c.strip() != ""]


def dimension_sync(folder):
    rules = active_rules(folder, "dim", ["source_table"])
    per_sink = defaultdict(list)
    for r in rows(folder, "db_changes"):
        rule = rules.get(((r["source"] or {}).get("table"),))
        if rule is None:
            continue
        img = obj(r["before"] if r["op"] == "d" else r["after"])
        if img is None:
            continue
        key = text(img.get(rule["sink_row_key"]))
        if key in (None, ""):
            continue
        per_sink[rule["sink_table"]].append(
            ((r["ts_ms"], r["change_seq"]), r["op"], key, img, tuple(columns(rule))))
    out = []
    for sink, changes in per_sink.items():
        state = {}
        for _o, op, key, img, cols in sorted(changes, key=lambda c: c[0]):
            if op == "d":
                state.pop(key, None)
                continue
            cur = state.setdefault(key, {})
            for c in cols:
                v = img.get(c)
                if v is not None and text(v) != "":
                    cur[c] = text(v)
        for key, cells in state.items():
            out += [(sink, key, c, v) for c, v in cells.items()]
    return out


def fact_route_write(folder):
    rules = active_rules(folder, "dwd", ["source_table", "source_type"])
    out = []
    for r in unique_changes(folder):
        stype = {"c": "insert", "u": "update"}.get(r["op"])
        rule = rules.get(((r["source"] or {}).get("table"), stype))
        if rule is None:
            continue
        img = obj(r["after"])
        if img is None:
            continue
        out += [(rule["sink_table"], r["change_seq"], c, text(img.get(c))) for c in columns(rule)]
    return out


# ---------------------------------------------------------------- traffic

def page_lines_split(folder):
    """(split page row, parsed line) pairs, with repaired is_new."""
    split = {(r[1]): r for r in log_split(folder) if r[0] == "page"}
    out = []
    for r, o, ts in clean_lines(folder):
        if r["log_offset"] in split:
            out.append((split[r["log_offset"]], o))
    return out


def window_texts(ms):
    start_local = (ms + OFFSET_MS) // 86_400_000 * 86_400_000
    s = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=start_local)
    e = s + dt.timedelta(days=1)
    return s.strftime("%Y-%m-%d %H:%M:%S"), e.strftime("%Y-%m-%d %H:%M:%S"), s.strftime("%Y-%m-%d")


def traffic_by_segment(folder):
    groups = defaultdict(lambda: [set(), set(), 0, None])
    for split, o in page_lines_split(folder):
        c = o["common"]
        key = (window_texts(split[7]), text(c.get("vc")), text(c.get("ch")), text(c.get("ar")),
               split[5])
        g = groups[key]
        if split[3] is not None:
            g[0].add(split[3])
        if text(c.get("sid")) is not None:
            g[1].add(text(c.get("sid")))
        g[2] += 1
        page = o.get("page") if isinstance(o.get("page"), dict) else {}
        d = page.get("during_time")
        if isinstance(d, (int, float)) and not isinstance(d, bool):
            g[3] = (g[3] or 0) + int(d)
    return [(*w, vc, ch, ar, n, len(g[0]), len(g[1]), g[2], g[3])
            for (w, vc, ch, ar, n), g in groups.items()]


def home_detail_visitors(folder):
    groups = defaultdict(lambda: (set(), set()))
    for split, _o in page_lines_split(folder):
        if split[6] in ("home", "good_detail"):
            g = groups[window_texts(split[7])]
            g[0 if split[6] == "home" else 1].update({split[3]} - {None})
    return [(*w, len(h), len(d)) for w, (h, d) in groups.items()]


def channel_visitors(folder):
    groups = defaultdict(set)
    for _r, o, _ts in clean_lines(folder):
        c = o["common"]
        g = groups[text(c.get("ch"))]
        if text(c.get("mid")) is not None:
            g.add(text(c.get("mid")))
    return [(ch, len(m)) for ch, m in groups.items()]


def login_returning_users(folder, n=7):
    days = defaultdict(set)
    for _r, o, ts in clean_lines(folder):
        uid = text(o["common"].get("uid"))
        if uid not in (None, ""):
            days[uid].add(local_date(ts))
    per = defaultdict(lambda: [0, 0])
    for uid, ds in days.items():
        prev = None
        for d in sorted(ds):
            per[d][0] += 1
            if prev is not None and (d - prev).days > n:
                per[d][1] += 1
            prev = d
    return [(d.isoformat(), a, b) for d, (a, b) in per.items()]


# ---------------------------------------------------------------- more jobs

def sku_orders(folder):
    sku = {r["id"]: r for r in rows(folder, "sku_info")}
    spu = {r["id"]: r["spu_name"] for r in rows(folder, "spu_info")}
    tm = {r["id"]: r["tm_name"] for r in rows(folder, "base_trademark")}
    c1 = {r["id"]: r["name"] for r in rows(folder, "base_category1")}
    c2 = {r["id"]: (r["name"], r["category1_id"]) for r in rows(folder, "base_category2")}
    c3 = {r["id"]: (r["name"], r["category2_id"]) for r in rows(folder, "base_category3")}
    groups = {}
    for e, i in table_changes(folder, "order_detail", ops=("c",)):
        if text(i.get("sku_id")) in (None, ""):
            continue
        key = (window_texts(e["ts_ms"]), int(i["sku_id"]))
        g = groups.setdefault(key, [None, None, None, None])
        price, num = money(i.get("order_price")), i.get("sku_num")
        orig = price * int(num) if price is not None and num is not None else None
        for k, v in enumerate([orig, money(i.get("split_activity_amount")),
                               money(i.get("split_coupon_amount")),
                               money(i.get("split_total_amount"))]):
            if v is not None:
                g[k] = (g[k] or 0) + v
    out = []
    for (w, sku_id), sums in groups.items():
        s = sku.get(sku_id) or {}
        c3id = s.get("category3_id")
        c3n, c2id = c3.get(c3id, (None, None))
        c2n, c1id = c2.get(c2id, (None, None))
        out.append((*w, sku_id, s.get("sku_name"), s.get("spu_id"), spu.get(s.get("spu_id")),
                    s.get("tm_id"), tm.get(s.get("tm_id")), c1id, c1.get(c1id), c2id, c2n,
                    c3id, c3n, *sums))
    return out


def comment_order_join(folder, lo=0, hi=7 * 86_400_000):
    orders = defaultdict(list)
    for e, i in table_changes(folder, "order_info"):
        orders[text(i["id"])].append((e, i))
    out = []
    for e, c in table_changes(folder, "comment_info"):
        for oe, o in orders.get(text(c.get("order_id")), []):
            if e["ts_ms"] - hi <= oe["ts_ms"] <= e["ts_ms"] - lo:
                out.append((text(c["id"]), text(c.get("user_id")), text(c.get("sku_id")),
                            text(c.get("order_id")), text(c.get("appraise")),
                            text(c.get("comment_txt")), e["ts_ms"], text(o["id"]),
                            text(o.get("user_id")), text(o.get("province_id")),
                            text(o.get("order_status")), money(o.get("total_amount")),
                            int(o["create_time"]) if o.get("create_time") is not None else None,
                            oe["ts_ms"]))
    return out


def lexicon_flags(folder, words=("垃圾", "假货", "骗子", "差评")):
    import unicodedata

    def fold(s):
        s = unicodedata.normalize("NFKC", s)
        return "".join(ch.lower() if "LATIN" in unicodedata.name(ch, "") else ch for ch in s)
    out = []
    for e, c in table_changes(folder, "comment_info", key=None):
        t = c.get("comment_txt")
        if t is None:
            continue
        ft = fold(text(t))
        for w in dict.fromkeys(words):
            if fold(w) and fold(w) in ft:
                out.append((e["change_seq"], text(c.get("id")), w))
    return out


def current_rows(folder, table, key="id"):
    best = {}
    for r in rows(folder, "db_changes"):
        if (r["source"] or {}).get("table") != table:
            continue
        img = obj(r["before"] if r["op"] == "d" else r["after"])
        if img is None or text(img.get(key)) in (None, ""):
            continue
        k = text(img[key])
        order = (r["ts_ms"], r["change_seq"])
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {k: obj(r["after"]) for k, (_o, r) in best.items() if r["op"] != "d"}


def dimension_enrich(folder):
    import hashlib
    prov = {r["id"]: r["name"] for r in rows(folder, "base_province")}
    dic = {r["row_key"]: r["dic_name"] for r in rows(folder, "base_dic")}

    def name(code):
        return None if code is None else dic.get(hashlib.md5(code.encode()).hexdigest())
    out = []
    for _k, o in current_rows(folder, "order_info").items():
        pid = o.get("province_id")
        pid = int(pid) if pid is not None else None
        st, pw = text(o.get("order_status")), text(o.get("payment_way"))
        out.append((text(o["id"]), text(o.get("user_id")), pid, prov.get(pid), st, name(st),
                    pw, name(pw)))
    return out


def user_demographics(folder):
    out = []
    for k, u in current_rows(folder, "user_info").items():
        g = text(u.get("gender"))
        out.append((k, "home" if g is None else g, *demographics(u.get("birthday"))))
    return out


def user_tags(folder):
    label = {uid: level for uid, level, _ts in latest_labels(folder)}
    orders, liked, seen = defaultdict(list), defaultdict(lambda: defaultdict(int)), {}
    for o in current_rows(folder, "order_info").values():
        orders[text(o.get("user_id"))].append(o)
    for row in order_scores(folder):
        if row[15] is not None:
            liked[row[1]][row[15]] += 1
    for r, o, _ts in clean_lines(folder):
        uid = text(o["common"].get("uid"))
        seen[uid] = max(seen.get(uid, r["arrived_at"]), r["arrived_at"])
    out = []
    for u in user_demographics(folder):
        uid = u[0]
        amounts = [money(o.get("total_amount")) for o in orders[uid]]
        times = [int(o["create_time"]) for o in orders[uid] if o.get("create_time") is not None]
        top = min(liked[uid].items(), key=lambda x: (-x[1], x[0].encode()))[0] if liked[uid] else None
        out.append((*u[:2], *u[3:], label.get(uid), len(orders[uid]), sum((a for a in amounts if a is not None), Decimal("0.00")),
                    max(times, default=None), top, seen.get(uid)))
    return out


ALT_BRAND = {"苹果12233": [0.9, 0.7, 0.5, 0.3, 0.2, 0.1], "香奈儿": [0.2, 0.4, 0.6, 0.7, 0.8, 0.8],
             "联想": [0.1, 0.2, 0.4, 0.6, 0.8, 0.7], "Redmi165165651": [0.8, 0.6, 0.4, 0.3, 0.2, 0.1],
             "金沙河": [0.4, 0.5, 0.6, 0.7, 0.8, 0.7]}


def alternate_scores(folder, theme="家庭与育儿"):
    lookup = snapshot_catalog(folder)
    out = []
    for lid, (_k, _he, _hi, _le, li) in first_pairs(folder).items():
        amt = money(li.get("split_total_amount"))
        a = amt if amt is not None else Decimal(0)
        band = "低价商品" if 0 <= a <= 1000 else ("中价商品" if 1000 < a <= 4000 else "高价商品")
        tm_name = lookup(text(li.get("sku_id")))[2]
        cat = score(SEARCH[theme], 0.3) if theme in SEARCH and theme != "健康与养生" else (
            Decimal("0.000"),) * 6
        brand = score(ALT_BRAND[tm_name], 0.2) if tm_name in ALT_BRAND else (Decimal("0.000"),) * 6
        out.append((lid, amt, tm_name, theme, *score(AMOUNT[band], 0.15), *cat, *brand))
    return out


def spu_catalog(folder):
    sku = {r["id"]: r for r in rows(folder, "sku_info")}
    spu = {r["id"]: r for r in rows(folder, "spu_info")}
    tm = {r["id"]: r["tm_name"] for r in rows(folder, "base_trademark")}
    base = snapshot_catalog(folder)
    c1 = {r["id"]: r["name"] for r in rows(folder, "base_category1")}
    c2 = {r["id"]: r["category1_id"] for r in rows(folder, "base_category2")}
    c3 = {r["id"]: r["category2_id"] for r in rows(folder, "base_category3")}
    del base

    def lookup(sku_id):
        try:
            s = sku.get(int(sku_id))
        except (TypeError, ValueError):
            s = None
        p = spu.get(s["spu_id"]) if s else None
        if p is None or p["tm_id"] not in tm:
            return None, None, None, None
        c2id = c3.get(p["category3_id"])
        c1id = c2.get(c2id)
        b1 = c1.get(c1id) if (p["category3_id"] in c3 and c2id in c2) else None
        return text(p["tm_id"]), text(p["category3_id"]), tm[p["tm_id"]], b1
    return lookup


def behaviour_records(folder):
    pages = page_scores(folder)
    by_uid = defaultdict(list)
    for p in pages:
        by_uid[p[0]].append(p)
    out = []
    for e, h in table_changes(folder, "order_info"):
        for p in by_uid.get(text(h.get("user_id")), []):
            if abs(p[-1] - e["ts_ms"]) <= 2 * 86_400_000:
                out.append((text(h["id"]), text(h.get("user_id")), money(h.get("total_amount")),
                            int(h["create_time"]) if h.get("create_time") is not None else None,
                            e["ts_ms"], p[3], p[4], p[2], p[5], p[6], p[7], p[-1]))
    return out


def band_confusion(folder):
    latest = {uid: level for uid, level, _ts in latest_labels(folder)}
    counts = defaultdict(int)
    for uid, _g, _bd, age, _dec, _z in user_demographics(folder):
        if age is None:
            continue
        band = ("under_18" if age < 18 else "18_24" if age <= 24 else "25_29" if age <= 29
                else "30_34" if age <= 34 else "35_39" if age <= 39 else "40_49" if age <= 49
                else "50")
        counts[(band, latest.get(uid, "none"))] += 1
    return [(a, b, n) for (a, b), n in counts.items()]


def band_joined_orders(folder):
    c1 = {r["id"]: r["name"] for r in rows(folder, "base_category1")}
    c2 = {r["id"]: r["category1_id"] for r in rows(folder, "base_category2")}
    c3 = {r["id"]: r["category2_id"] for r in rows(folder, "base_category3")}
    skus = defaultdict(list)
    for e, i in table_changes(folder, "sku_info"):
        skus[text(i["id"])].append((e["ts_ms"], i))
    brands = defaultdict(list)
    for e, i in table_changes(folder, "base_trademark"):
        brands[text(i["id"])].append((e["ts_ms"], i))
    heads = defaultdict(list)
    for e, i in table_changes(folder, "order_info"):
        heads[text(i["id"])].append((e, i))
    out = []
    for le, li in table_changes(folder, "order_detail"):
        for he, hi in heads.get(text(li.get("order_id")), []):
            if abs(he["ts_ms"] - le["ts_ms"]) > 120_000:
                continue
            t1 = max(he["ts_ms"], le["ts_ms"])
            for sts, s in skus.get(text(li.get("sku_id")), []):
                if abs(sts - t1) > 120_000:
                    continue
                t2 = max(t1, sts)
                for bts, b in brands.get(text(s.get("tm_id")), []):
                    if abs(bts - t2) > 120_000:
                        continue
                    c3id = s.get("category3_id")
                    c3id_i = int(c3id) if c3id is not None else None
                    c2id = c3.get(c3id_i)
                    c1id = c2.get(c2id)
                    b1 = c1.get(c1id) if (c3id_i in c3 and c2id in c2) else None
                    def cat(_sid, s=s, b=b, b1=b1):
                        return (text(s.get("tm_id")), text(s.get("category3_id")),
                                text(b.get("tm_name")), b1)
                    row = _score_row(he, hi, le, li, cat)
                    out.append(row)
    return out


def _score_row(he, hi, le, li, catalog, mode="standard", price_field="original_total_amount"):
    tm_id, c3id, tm_name, b1 = catalog(text(li.get("sku_id")))
    ct = hi.get("create_time")
    ct = int(ct) if ct is not None else None
    period = slot(local_hour(ct)) if ct is not None else None
    pr = price_range(money(hi.get(price_field)), mode)
    return (
        text(hi["id"]), text(hi.get("user_id")), money(hi.get("total_amount")),
        money(hi.get("original_total_amount")), ct,
        local_date(ct).isoformat() if ct is not None else None, pr, period, he["ts_ms"],
        text(li["id"]), text(li.get("sku_id")), text(li.get("sku_name")), tm_id, tm_name, c3id, b1,
        *(score(TIME[period], 0.10) if period else (None,) * 6),
        *(score(AMOUNT[pr], 0.15) if pr else (None,) * 6),
        *named_scores(tm_name, BRAND, BRAND_OTHER, 0.20),
        *named_scores(b1, CATEGORY, CATEGORY_OTHER, 0.30),
    )
