"""A plain-Python statement of the event decoding rules, for comparison."""

from __future__ import annotations

import json
import math

STRING_FIELDS = ("transaction_id", "trans_date_trans_time", "merchant", "category", "first", "last", "gender",
                 "street", "city", "state", "job", "dob", "trans_num", "timestamp", "server_timestamp")
DOUBLE_FIELDS = ("amt", "lat", "long")
INT_FIELDS = ("zip", "city_pop")
FIELDS = ("transaction_id", "trans_date_trans_time", "merchant", "category", "amt", "first", "last", "gender",
          "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob", "trans_num", "timestamp",
          "server_timestamp")


class Num:
    """A JSON number with its exact text."""

    def __init__(self, text, is_int):
        self.text, self.is_int = text, is_int


def _load(text):
    return json.loads(text, parse_int=lambda t: Num(t, True), parse_float=lambda t: Num(t, False),
                      parse_constant=lambda t: Num(t, False))


def decode(text):
    """The 20 event fields of one JSON text, or None when it is not one JSON object."""
    if text is None or text == "":
        return None
    try:
        obj = _load(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in STRING_FIELDS:
            out[f] = v if isinstance(v, str) else (v.text if isinstance(v, Num) else None)
        elif f in DOUBLE_FIELDS:
            out[f] = float(v.text) if isinstance(v, Num) else None
        else:
            ok = isinstance(v, Num) and v.is_int and -2**31 <= int(v.text) < 2**31
            out[f] = int(v.text) if ok else None
    return out


def scorable(ev):
    return ev is not None and all(
        ev[c] is not None and not (isinstance(ev[c], float) and math.isnan(ev[c]))
        for c in ("amt", "lat", "long", "city_pop"))


def clean_line(line):
    if line is None:
        return None
    if line.startswith("\ufeff"):
        line = line[1:]
    return line.rstrip("\r")
