"""A plain sequential model of intake and mold counters, written from the rules.

It replays forms and requests one at a time in ``seq`` order with Python
dictionaries, the way the shop's application handles one request after
another, and serves as the brute-force reference for the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd

INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DEC_RE = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
DATE_RE = re.compile(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")


def _empty(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v == ""


def _int(v):
    if _empty(v) or not INT_RE.match(v):
        return None
    n = int(v.strip())
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def _num(v):
    if v is None or not DEC_RE.match(v):
        return None
    x = float(v.strip())
    return x if math.isfinite(x) else None


def validate(row) -> tuple:
    """``(reason, product_id, count, measurement_ts)`` of one raw form."""
    pid, cnt = _int(row["product_id"]), _int(row["count"])
    day = None
    md = row["measurement_date"]
    if not _empty(md) and DATE_RE.match(md):
        try:
            day = dt.datetime.strptime(md, "%d-%m-%Y").date()
        except ValueError:
            day = None
    fields = row["fields"] if row["fields"] is not None else []
    values = [v for _, v in fields if not _empty(v)]
    if pid is None:
        reason = "bad_product"
    elif cnt is None:
        reason = "bad_count"
    elif day is None:
        reason = "bad_date"
    elif cnt <= 0:
        reason = "count_not_positive"
    elif _empty(row["machine_number"]):
        reason = "no_machine"
    elif any(_num(v) is None for v in values):
        reason = "bad_reading"
    elif not values:
        reason = "no_readings"
    else:
        reason = None
    ts = None
    if reason is None:
        r = row["received_at"]
        ts = dt.datetime(day.year, day.month, day.day, r.hour, r.minute, r.second)
    return reason, pid, cnt, ts


def replay_intake(submissions: pd.DataFrame, measurements: pd.DataFrame, machine_state: pd.DataFrame,
                  molds: pd.DataFrame) -> dict:
    """Decisions and credits of the whole submission log, one form at a time."""
    forms = submissions.drop_duplicates("seq").sort_values("seq")
    stored = measurements[measurements.machine_number.notna() & measurements.inspector.notna()].copy()
    stored["day"] = stored.measurement_date.dt.date
    ref = stored.groupby(["product_id", "machine_number", "inspector", "day"]).measurement_date.max().to_dict()
    ref = {k: v.to_pydatetime() for k, v in ref.items()}
    state = {r.machine_number: (r.last_product_id, r.last_count) for r in machine_state.itertuples()}
    molds_of: dict = {}
    for m in molds.itertuples():
        molds_of.setdefault(m.product_id, []).append(m.id)
    decisions, credits = {}, []
    for row in forms.to_dict("records"):
        reason, pid, cnt, ts = validate(row)
        accepted = False
        previous = None
        if reason is None:
            key = (pid, row["machine_number"], row["inspector"], ts.date())
            # NULL equals nothing: a form without inspector never meets a reference time.
            previous = None if _empty(row["inspector"]) and row["inspector"] != "" else ref.get(key)
            if previous is not None and (ts - previous).total_seconds() < 300:
                reason = "duplicate"
            else:
                accepted = True
                if previous is not None or not (_empty(row["inspector"]) and row["inspector"] != ""):
                    ref[key] = ts
        decisions[row["seq"]] = (reason, accepted, previous, pid, cnt, ts)
        if accepted:
            m = row["machine_number"]
            if m in state:
                prev_p, prev_c = state[m]
                if prev_p is not None and not pd.isna(prev_p) and prev_p != pid:
                    prev_c = None if prev_c is None or pd.isna(prev_c) else int(prev_c)
                    for mold in molds_of.get(int(prev_p), [None]):
                        credits.append((row["seq"], m, int(prev_p), mold, prev_c))
            state[m] = (pid, cnt)
    return {"decisions": decisions, "credits": credits, "state": state}


def replay_cycles(molds: pd.DataFrame, credits: list, resets: list) -> dict:
    """Counter per mold after credits and resets merged in ``seq`` order."""
    events = [(s, "credit", mold, c) for s, _, _, mold, c in credits if mold is not None]
    events += [(s, "reset", mold, None) for mold, s in resets]
    events.sort(key=lambda e: e[0])
    total = {m.id: (None if pd.isna(m.total_cycles) else int(m.total_cycles)) for m in molds.itertuples()}
    for _, kind, mold, amount in events:
        if mold not in total:
            continue
        if kind == "reset":
            total[mold] = 0
        elif total[mold] is not None:
            total[mold] = None if amount is None else total[mold] + amount
    return total
