"""A plain-Python reading of one delivered CSV movie record, used as the expected answer."""

import datetime
import re

INT_RE = re.compile(r" *[+-]?[0-9]+ *")
DEC_RE = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
DATE_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")


def split_record(line):
    """Unquoted fields of a record, or None when it is not valid CSV."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            piece = line[i:] if j < 0 else line[i:j]
            if '"' in piece:
                return None
            fields.append(piece)
            if j < 0:
                return fields
            i = j + 1


def to_int(v):
    if v is None or not INT_RE.fullmatch(v):
        return None
    x = int(v.strip(" "))
    return x if -(2**63) <= x < 2**63 else None


def to_float(v):
    if v is None or not DEC_RE.fullmatch(v):
        return None
    return float(v.strip(" "))


def to_date(v):
    if v is None:
        return None
    m = DATE_RE.match(v)
    if not m:
        return None
    try:
        return datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def typed(fields):
    f = [x if x != "" else None for x in fields] + [None] * 8
    return (to_int(f[0]), f[1], f[2], to_date(f[3]), f[4], to_int(f[5]), to_int(f[6]), to_float(f[7]))


def reason(line):
    fields = split_record(line)
    if fields is None:
        return "bad_quoting"
    if len(fields) != 8:
        return "field_count"
    f = [x if x != "" else None for x in fields]
    if f[0] is None:
        return "missing_id"
    for i, rx in ((0, INT_RE), (5, INT_RE), (6, INT_RE), (7, DEC_RE)):
        if f[i] is not None and not rx.fullmatch(f[i]):
            return "bad_number"
    if f[3] is not None and not DATE_RE.match(f[3]):
        return "bad_date"
    return None
