"""A plain-Python, file-at-a-time 835 reader used only as a test oracle.

It walks each file's segment list with ordinary loops, written straight from
the rules the Spark jobs document, so a misreading in the array-function
parsers shows up as a row difference. It is deliberately simple and slow.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

PLAIN_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def accepted(path: str) -> bool:
    return path.rsplit("/", 1)[-1].lower().endswith(".edi")


def practice_of(path: str) -> str:
    parts = path.split("/")
    return parts[-2] if len(parts) >= 2 else ""


def segments_of(content: bytes) -> list[list[str]]:
    text = content.decode("utf-8", errors="replace").replace("\r", "").replace("\n", "")
    return [p.split("*") for p in text.split("~") if p.split("*")[0] != ""]


def get(e: list[str] | None, i: int) -> str | None:
    return e[i] if e is not None and i < len(e) else None


def number(v: str | None, scale: str = "0.01") -> Decimal | None:
    if v is None or not PLAIN_DECIMAL.fullmatch(v):
        return None
    return Decimal(v).quantize(Decimal(scale), rounding=ROUND_HALF_UP)


def first(segs, pred):
    return next((e for e in segs if pred(e)), None)


def last(segs, pred):
    return next((e for e in reversed(segs) if pred(e)), None)


def is_q(name: str, qual: str):
    return lambda e: e[0] == name and get(e, 1) == qual


# ---- the loader's claim records -------------------------------------------------

def claim_records(files: list[dict]) -> list[dict]:
    """One record per CLP: claim from a CLP to the next CLP or the file end."""
    out = []
    for f in files:
        if not accepted(f["path"]):
            continue
        segs = segments_of(f["content"])
        starts = [i for i, e in enumerate(segs) if e[0] == "CLP"]
        for seq, s in enumerate(starts):
            end = starts[seq + 1] if seq + 1 < len(starts) else len(segs)
            claim = segs[s:end]
            clp = claim[0]
            payer = last(segs[:s], lambda e: is_q("N1", "PR")(e) and len(e) > 2)
            reasons = [e[2] for e in claim if e[0] == "CAS" and len(e) > 2 and e[2] != ""]
            cpt = ""
            for e in claim:
                comps = (get(e, 1) or "").split(":")
                if e[0] == "SVC" and (get(e, 1) or "").startswith("HC:") and len(comps) > 1 and comps[1] != "":
                    cpt = comps[1]
                    break
            dtm = last(claim, lambda e: e[0] == "DTM" and get(e, 1) in ("232", "233") and len(e) > 2)
            raw = get(clp, 3)
            if raw is None or raw == "":
                balance, ok = Decimal("0.00"), True
            else:
                balance = number(raw)
                ok = balance is not None
            out.append({
                "file_id": f["file_id"], "claim_seq": seq, "path": f["path"], "load_run": f["load_run"],
                "modified_at": f["modified_at"], "raw_balance": raw,
                "Claim_ID": get(clp, 1) or "", "Payer_ID": payer[2] if payer else "", "CPT_Code": cpt,
                "Group_Code": None, "CARC_Code": reasons[0] if reasons else "",
                "RARC_Code": reasons[1] if len(reasons) > 1 else "", "Balance_Amount": balance,
                "Status": get(clp, 2) or "", "Denial_Date": dtm[2] if dtm else "",
                "Practice_Type": practice_of(f["path"]), "balance_ok": ok,
            })
    return out


CLAIM_KEYS = [
    "Claim_ID", "Payer_ID", "CPT_Code", "Group_Code", "CARC_Code", "RARC_Code",
    "Balance_Amount", "Status", "Denial_Date", "Practice_Type",
]


def load_claims(files: list[dict]) -> dict[str, dict]:
    """Last good version of every claim ID, versions in load order."""
    good = [r for r in claim_records(files) if r["balance_ok"]]
    good.sort(key=lambda r: (r["load_run"], r["modified_at"], r["path"], r["claim_seq"]))
    table = {}
    for r in good:
        table[r["Claim_ID"]] = {k: r[k] for k in CLAIM_KEYS}
    return table


# ---- remittance tables ------------------------------------------------------------

def transactions(segs):
    """(start, end) of each transaction: from ST to its SE (inclusive) or the next ST."""
    sts = [i for i, e in enumerate(segs) if e[0] == "ST"]
    out = []
    for k, s in enumerate(sts):
        nxt = sts[k + 1] if k + 1 < len(sts) else len(segs)
        se = next((i for i in range(s + 1, nxt) if segs[i][0] == "SE"), None)
        out.append((s, se + 1 if se is not None else nxt))
    return out


def remittances(files: list[dict]) -> list[tuple]:
    rows = []
    for f in files:
        if not accepted(f["path"]):
            continue
        segs = segments_of(f["content"])
        for seq, (s, e) in enumerate(transactions(segs)):
            body = segs[s:e]
            clp = next((i for i, x in enumerate(body) if x[0] == "CLP"), len(body))
            head = body[:clp]
            bpr = first(head, lambda x: x[0] == "BPR")
            trn = first(head, lambda x: x[0] == "TRN")
            dtm = first(head, is_q("DTM", "405"))
            pr = first(head, is_q("N1", "PR"))
            pe = first(head, is_q("N1", "PE"))
            ref2u = first(head, is_q("REF", "2U"))
            reftj = first(head, is_q("REF", "TJ"))
            isa = last(segs[:s], lambda x: x[0] == "ISA")
            gs = last(segs[:s], lambda x: x[0] == "GS")
            payer_id = get(ref2u, 2)
            if payer_id is None:
                payer_id = get(pr, 4)
            rows.append((
                f["file_id"], seq, get(isa, 13), get(gs, 6), get(segs[s], 2), number(get(bpr, 2)),
                get(bpr, 4), get(bpr, 16), get(trn, 2), get(dtm, 2), get(pr, 2), payer_id,
                get(pe, 2), get(pe, 4), get(reftj, 2),
            ))
    return rows


def claims_of(segs):
    """(claim_seq, txn_seq, segments) per claim: CLP up to next CLP, PLB, SE or end."""
    out = []
    n_st = 0
    seq = 0
    i = 0
    while i < len(segs):
        if segs[i][0] == "ST":
            n_st += 1
        if segs[i][0] == "CLP":
            j = i + 1
            while j < len(segs) and segs[j][0] not in ("CLP", "PLB", "SE"):
                j += 1
            out.append((seq, n_st - 1 if n_st else None, segs[i:j]))
            seq += 1
            i = j
            continue
        i += 1
    return out


def lines_of(claim):
    """Line number of every segment in the claim (None before the first SVC)."""
    line, out = None, []
    for e in claim:
        if e[0] == "SVC":
            line = 0 if line is None else line + 1
        out.append(line)
    return out


def claim_payments(files: list[dict]) -> list[tuple]:
    rows = []
    for f in files:
        if not accepted(f["path"]):
            continue
        for seq, txn, claim in claims_of(segments_of(f["content"])):
            clp = claim[0]
            qc = first(claim, is_q("NM1", "QC"))
            prov = first(claim, is_q("NM1", "82"))
            d232 = last(claim, is_q("DTM", "232"))
            d233 = last(claim, is_q("DTM", "233"))
            rows.append((
                f["file_id"], txn, seq, get(clp, 1), get(clp, 2), number(get(clp, 3)), number(get(clp, 4)),
                number(get(clp, 5)), get(clp, 6), get(clp, 7), get(qc, 3), get(qc, 4), get(qc, 9),
                get(prov, 9), get(d232, 2), get(d233, 2),
            ))
    return rows


def service_lines(files: list[dict]) -> list[tuple]:
    rows = []
    for f in files:
        if not accepted(f["path"]):
            continue
        for seq, _txn, claim in claims_of(segments_of(f["content"])):
            at = lines_of(claim)
            for line in sorted({x for x in at if x is not None}):
                segs = [e for e, a in zip(claim, at) if a == line]
                svc = segs[0]
                comps = get(svc, 1).split(":") if get(svc, 1) is not None else []
                dtm = first(segs, is_q("DTM", "472"))
                ref = first(segs, is_q("REF", "6R"))
                amt = first(segs, is_q("AMT", "B6"))
                rows.append((
                    f["file_id"], seq, line, comps[0] if comps else None, comps[1] if len(comps) > 1 else None,
                    tuple(c for c in comps[2:] if c != ""), number(get(svc, 2)), number(get(svc, 3)),
                    number(get(svc, 5)), get(dtm, 2), get(ref, 2), number(get(amt, 2)),
                ))
    return rows


def claim_adjustments(files: list[dict]) -> list[tuple]:
    rows = []
    for f in files:
        if not accepted(f["path"]):
            continue
        for seq, _txn, claim in claims_of(segments_of(f["content"])):
            cas_seq = 0
            for e, line in zip(claim, lines_of(claim)):
                if e[0] != "CAS":
                    continue
                for t in range(6):
                    reason = get(e, 2 + 3 * t)
                    if reason is None or reason == "":
                        continue
                    rows.append((
                        f["file_id"], seq, cas_seq, t, "claim" if line is None else "line", line, get(e, 1),
                        reason, number(get(e, 3 + 3 * t)), number(get(e, 4 + 3 * t)),
                    ))
                cas_seq += 1
    return rows


def line_remarks(files: list[dict]) -> list[tuple]:
    rows = []
    for f in files:
        if not accepted(f["path"]):
            continue
        for seq, _txn, claim in claims_of(segments_of(f["content"])):
            lq_seq = 0
            for e, line in zip(claim, lines_of(claim)):
                if e[0] != "LQ":
                    continue
                if get(e, 1) == "HE" and get(e, 2):
                    rows.append((f["file_id"], seq, lq_seq, line, e[2]))
                lq_seq += 1
    return rows


def provider_balance_adjustments(files: list[dict]) -> list[tuple]:
    rows = []
    for f in files:
        if not accepted(f["path"]):
            continue
        segs = segments_of(f["content"])
        n_st, plb_seq = 0, 0
        for e in segs:
            if e[0] == "ST":
                n_st += 1
            if e[0] != "PLB":
                continue
            for j in range(max((len(e) - 2) // 2, 0)):
                code, amt = get(e, 3 + 2 * j), get(e, 4 + 2 * j)
                if not code and not amt:
                    continue
                parts = code.split(":") if code is not None else []
                rows.append((
                    f["file_id"], n_st - 1 if n_st else None, plb_seq, j, get(e, 1), get(e, 2),
                    parts[0] if parts else None, parts[1] if len(parts) > 1 else None, number(amt),
                ))
            plb_seq += 1
    return rows


def audit_envelopes(files: list[dict]) -> list[tuple]:
    rows = []
    for f in files:
        if not accepted(f["path"]):
            continue
        segs = segments_of(f["content"])
        sts = [i for i, e in enumerate(segs) if e[0] == "ST"]
        se_ok = bool(segs)  # of every ST; so also where there is none
        for k, s in enumerate(sts):
            nxt = sts[k + 1] if k + 1 < len(sts) else len(segs)
            se = next((i for i in range(s + 1, nxt) if segs[i][0] == "SE"), None)
            count = get(segs[se], 1) if se is not None else None
            if not (se is not None and count is not None and count.strip().lstrip("+-").isdigit()
                    and int(count) == se - s + 1 and get(segs[se], 2) == get(segs[s], 2)):
                se_ok = False
        ge = last(segs, lambda e: e[0] == "GE")
        gs = last(segs, lambda e: e[0] == "GS")
        isa = last(segs, lambda e: e[0] == "ISA")
        ge_count = get(ge, 1)
        ge_ok = (ge is not None and ge_count is not None and ge_count.strip().lstrip("+-").isdigit()
                 and int(ge_count) == len(sts) and get(ge, 2) is not None and get(ge, 2) == get(gs, 6))
        iea_ok = bool(segs) and segs[-1][0] == "IEA" and get(segs[-1], 2) is not None and get(segs[-1], 2) == get(isa, 13)
        rows.append((f["file_id"], f["path"], len(segs), len(sts), se_ok, ge_ok, iea_ok,
                     se_ok and ge_ok and iea_ok and len(sts) > 0))
    return rows
