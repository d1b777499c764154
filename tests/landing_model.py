"""A plain-Python model of the landing-zone reading rules, for tests.

Objects stored again under a path count once (first landing).  A unit is
one line of a '.jsonl' object or a whole other data object; blank units
hold nothing; a leading byte-order mark is ignored.  The unit's first JSON
value is read: an array gives one record per element, an object one
record.  A unit is 'malformed' when that value is not JSON, and
'type_mismatch' when a record does not fit the register schema (a number,
object or array field holding something else, or a record that is not an
object).
"""

from __future__ import annotations

import json
import re

NUMBERS = {"_id", "capital_eur"}
OBJECTS = {"siege": {"latitude", "longitude"}, "identifiants": None}
ARRAYS_OF_OBJECTS = {"dirigeants": {"annee_de_naissance"}, "finances": {"annee", "ca", "resultat_net"}}


def _is_number(v):
    return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))


def _fits_object(v, numeric_fields):
    if v is None:
        return True
    if not isinstance(v, dict):
        return False
    return all(_is_number(v.get(k)) for k in (numeric_fields or ()))


def _fits_array(v, check):
    return v is None or (isinstance(v, list) and all(check(x) for x in v))


def fits(rec) -> bool:
    if not isinstance(rec, dict):
        return False
    if not all(_is_number(rec.get(k)) for k in NUMBERS):
        return False
    if not _fits_object(rec.get("siege"), OBJECTS["siege"]):
        return False
    ids = rec.get("identifiants")
    if ids is not None and not isinstance(ids, dict):
        return False
    for name, nums in ARRAYS_OF_OBJECTS.items():
        if not _fits_array(rec.get(name), lambda x, n=nums: _fits_object(x, n)):
            return False
    if not _fits_array(rec.get("tags"), lambda x: True):
        return False
    if not _fits_array(rec.get("coordonnees_historiques"),
                       lambda x: _fits_array(x, _is_number)):
        return False
    comp = rec.get("complements")
    if comp is not None:
        if not isinstance(comp, dict):
            return False
        if not _fits_array(comp.get("liste_idcc"), lambda x: True):
            return False
        ct = comp.get("collectivite_territoriale")
        if ct is not None:
            if not isinstance(ct, dict):
                return False
            if not _fits_array(ct.get("elus"), lambda x: _fits_object(x, {"age"})):
                return False
    return True


def first_copies(objects):
    best = {}
    for o in objects:
        k = o["path"]
        if k not in best or (o["landed_at"], o["file_id"]) < (best[k]["landed_at"], best[k]["file_id"]):
            best[k] = o
    return list(best.values())


def units(objects):
    """(source, path, line, text, records or None, reason) for every non-blank unit."""
    out = []
    for o in first_copies([o for o in objects if not o["path"].endswith("/metadata.json")]):
        if o["path"].endswith(".jsonl"):
            pieces = [(i + 1, p) for i, p in enumerate(o["body"].split("\n"))]
        else:
            pieces = [(None, o["body"])]
        for line, piece in pieces:
            text = re.sub(r"(?:\r\n|\r|\n)\Z", "", piece)
            u = text[1:] if text.startswith("﻿") else text
            if not u.strip(" \t\r\n"):
                continue
            try:
                value, _ = json.JSONDecoder().raw_decode(u.lstrip(" \t\r\n"))
            except ValueError:
                out.append((o["source"], o["path"], line, text, None, "malformed"))
                continue
            recs = value if isinstance(value, list) else [value]
            if isinstance(value, (dict, list)) and all(fits(r) for r in recs):
                out.append((o["source"], o["path"], line, text, recs, None))
            else:
                out.append((o["source"], o["path"], line, text, None, "type_mismatch"))
    return out
