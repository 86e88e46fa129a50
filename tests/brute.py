"""Plain-Python versions of the feed rules, for checking the Spark jobs.

Small and slow on purpose: they read the whole input into memory and follow
the rules character by character.
"""

from __future__ import annotations

import datetime as dt
import re

NULL_TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
}


def file_content(lines: dict[int, bytes]) -> str | None:
    parts = []
    for no in sorted(lines):
        raw = lines[no]
        if raw.endswith(b"\r"):
            raw = raw[:-1]
        if no == 1 and raw.startswith(b"\xef\xbb\xbf"):
            raw = raw[3:]
        try:
            parts.append((no, raw.decode("utf-8")))
        except UnicodeDecodeError:
            return None
    return parts


def parse_records(parts):
    """[(line_no, fields)] for one file's (line_no, text) lines."""
    out = []
    fields, field, state, start = None, None, "start_record", None
    for no, text in parts:
        if state == "start_record":
            if text == "":
                continue
            fields, field, state, start = [], "", "start_field", no
        else:
            field += "\n"
        for ch in text:
            if state == "start_field":
                if ch == '"':
                    state = "quoted"
                elif ch == ",":
                    fields.append(field)
                    field = ""
                else:
                    field += ch
                    state = "plain"
            elif state == "plain":
                if ch == ",":
                    fields.append(field)
                    field, state = "", "start_field"
                else:
                    field += ch
            elif state == "quoted":
                if ch == '"':
                    state = "quote_in_quoted"
                else:
                    field += ch
            elif state == "quote_in_quoted":
                if ch == '"':
                    field += '"'
                    state = "quoted"
                elif ch == ",":
                    fields.append(field)
                    field, state = "", "start_field"
                else:
                    field += ch
                    state = "plain"
        if state != "quoted":
            fields.append(field)
            out.append((start, fields))
            state = "start_record"
    if state == "quoted":
        fields.append(field)
        out.append((start, fields))
    return out


def records_by_file(lines) -> dict[int, list[tuple[int, list[str]]] | None]:
    """``{file_id: [(line_no, fields)] or None when undecodable}``."""
    files: dict[int, dict[int, bytes]] = {}
    for file_id, line_no, raw in lines:
        files.setdefault(file_id, {})[line_no] = bytes(raw)
    result = {}
    for file_id, file_lines in files.items():
        parts = file_content(file_lines)
        result[file_id] = None if parts is None else parse_records(parts)
    return result


_ID = re.compile(r"([+-]?)([0-9]+)(\.[0-9]*)?")
_TS = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[Zz]")


def null_token(value):
    return None if value is None or value in NULL_TOKENS else value


def parse_id(text):
    if text is None:
        return None
    m = _ID.fullmatch(text.strip(" "))
    if not m:
        return None
    value = int(m.group(1) + m.group(2))
    return value if -(2**63) <= value < 2**63 else None


def parse_ts(text):
    if text is None:
        return None
    m = _TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = map(int, m.groups())
    if y == 0 or h > 23 or mi > 59 or s > 59:
        return None
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


WIDTH = {"file_departments": 2, "file_jobs": 2, "file_hired_employees": 5}


def feed_outputs(files_rows, lines_rows, stored_hire_ids):
    """Every feed output computed in plain Python.

    ``files_rows``: (file_id, upload_id, form_field); ``lines_rows``:
    (file_id, line_no, raw); ``stored_hire_ids``: ids of hired_employees.
    """
    recs = records_by_file(lines_rows)
    out = {"records": [], "status": {}, "dims": [], "hires": []}
    for file_id, rs in recs.items():
        for i, (line_no, fields) in enumerate(rs or [], start=1):
            out["records"].append((file_id, line_no, i, tuple(fields), len(fields)))
    for file_id, upload_id, form_field in files_rows:
        width = WIDTH.get(form_field)
        rs = recs.get(file_id, [])
        if width is None:
            status, n = "unknown_field", (len(rs) if rs is not None else 0)
        elif rs is None:
            status, n = "undecodable", 0
        else:
            n = len(rs)
            if n == 0:
                status = "empty"
            elif max(len(f) for _, f in rs) > width:
                status = "too_wide"
            elif not any(len(f) == width for _, f in rs):
                status = "short"
            else:
                status = "ok"
        if rs is None:
            n = 0
        out["status"][file_id] = (file_id, upload_id, form_field, status, n)
        if status != "ok":
            continue
        for i, (line_no, fields) in enumerate(rs, start=1):
            vals = [null_token(fields[k]) if k < len(fields) else None for k in range(width)]
            empty = all(v is None for v in vals)
            if form_field == "file_hired_employees":
                rec = {
                    "file_id": file_id, "line_no": line_no, "record_no": i, "upload_id": upload_id,
                    "id": parse_id(vals[0]), "name": vals[1] if vals[1] is not None else "",
                    "hire_datetime": parse_ts(vals[2]), "department_id": parse_id(vals[3]),
                    "job_id": parse_id(vals[4]), "datetime_text": vals[2], "empty": empty,
                }
                reason = None
                for col in ("hire_datetime", "id", "department_id", "job_id"):
                    if rec[col] is None:
                        reason = col
                        break
                rec["reject_reason"] = reason
                out["hires"].append(rec)
            else:
                out["dims"].append({
                    "file_id": file_id, "line_no": line_no, "record_no": i,
                    "feed": "departments" if form_field == "file_departments" else "jobs",
                    "id": parse_id(vals[0]), "name": vals[1] if vals[1] is not None else "",
                    "empty": empty, "upload_id": upload_id,
                })
    latest = {}
    for r in out["hires"]:
        if r["empty"] or r["reject_reason"] is not None:
            continue
        key = (r["file_id"], r["id"])
        if key not in latest or latest[key]["record_no"] < r["record_no"]:
            latest[key] = r
    out["latest"] = latest
    return out


def sequential_load(files_rows, lines_rows, departments, jobs, hires):
    """Apply uploads one at a time, as the loader is specified.

    ``files_rows``: (file_id, upload_id, form_field, received_at);
    ``departments``/``jobs``: {id: name}; ``hires``: {id: (name, ts, dept, job)}.
    """
    out = feed_outputs([(f, u, ff) for f, u, ff, _ in files_rows], lines_rows, set(hires))
    status = out["status"]
    uploads = {}
    for f, u, ff, at in files_rows:
        uploads.setdefault(u, {"at": at, "files": []})
        uploads[u]["at"] = min(uploads[u]["at"], at)
        uploads[u]["files"].append((f, ff))
    order = sorted(uploads, key=lambda u: (uploads[u]["at"], u))
    dims_by_file, hires_by_file, records_by_file_ = {}, {}, {}
    for d in out["dims"]:
        records_by_file_.setdefault(d["file_id"], []).append(d)
    for h in out["hires"]:
        records_by_file_.setdefault(h["file_id"], []).append(h)
    state = {"departments": dict(departments), "jobs": dict(jobs)}
    hire_state = dict(hires)
    outcomes, metrics, renames, transfers = [], [], [], []
    for seq, u in enumerate(order, start=1):
        by_form = {}
        for f, ff in uploads[u]["files"]:
            by_form.setdefault(ff, []).append(f)
        reason = None
        forms = ("file_departments", "file_jobs", "file_hired_employees")
        if any(len(by_form.get(ff, [])) != 1 for ff in forms):
            reason = "missing_file"
        elif any(status[by_form[ff][0]][3] != "ok" for ff in forms):
            reason = "bad_file"
        else:
            dim_files = {"departments": by_form["file_departments"][0], "jobs": by_form["file_jobs"][0]}
            recs = {k: [r for r in records_by_file_.get(f, []) if not r["empty"]] for k, f in dim_files.items()}
            if any(r["id"] is None for k in recs for r in recs[k]):
                reason = "bad_dimension_id"
            else:
                new_state = {}
                for k in recs:
                    merged = dict(state[k])
                    for r in sorted(recs[k], key=lambda r: r["record_no"]):
                        merged[r["id"]] = r["name"]
                    new_state[k] = merged
                    if len(set(merged.values())) != len(merged):
                        reason = "duplicate_name"
        outcomes.append((u, uploads[u]["at"], seq, "applied" if reason is None else "refused", reason))
        if reason is not None:
            continue
        for k, f in (("departments", by_form["file_departments"][0]), ("jobs", by_form["file_jobs"][0])):
            rs = records_by_file_.get(f, [])
            kept = {}
            for r in rs:
                if not r["empty"]:
                    kept[r["id"]] = r["name"]
            ins = sum(1 for i in kept if i not in state[k])
            for i, n in kept.items():
                if i in state[k] and state[k][i] != n:
                    renames.append((u, seq, k, i, state[k][i], n))
            metrics.append((u, seq, k, len(rs), sum(r["empty"] for r in rs), 0, ins, len(kept) - ins))
            state[k] = new_state[k]
        f = by_form["file_hired_employees"][0]
        rs = records_by_file_.get(f, [])
        kept = {}
        for r in sorted(rs, key=lambda r: r["record_no"]):
            if not r["empty"] and r["reject_reason"] is None:
                kept[r["id"]] = (r["name"], r["hire_datetime"], r["department_id"], r["job_id"])
        ins = sum(1 for i in kept if i not in hire_state)
        for i, row in kept.items():
            if i in hire_state and hire_state[i][2] != row[2]:
                transfers.append((u, seq, i, hire_state[i][2], row[2]))
        rej = sum(1 for r in rs if not r["empty"] and r["reject_reason"] is not None)
        metrics.append((u, seq, "hired_employees", len(rs), sum(r["empty"] for r in rs), rej, ins, len(kept) - ins))
        hire_state.update(kept)
    return {
        "outcomes": outcomes,
        "departments": state["departments"],
        "jobs": state["jobs"],
        "hires": hire_state,
        "metrics": metrics,
        "renames": renames,
        "transfers": transfers,
        "hire_records": out["hires"],
    }
