"""Cleaning over whole tables, checked against a plain row-by-row version of the same rules."""

import datetime
import re

import pandas as pd

from ludex import jobs

TOKENS = {"NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA", "#N/A",
          "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", ""}
NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
STRIP = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def missing(v):
    return None if v is None or v in TOKENS else v


def number(v):
    if v is None or not NUMBER.match(v):
        return None
    x = float(v.strip())
    return x if abs(x) < float("inf") else None


def whole(v):
    if v is None or not NUMBER.match(v):
        return None
    from decimal import Decimal
    d = Decimal(v.strip())
    return int(d) if d == d.to_integral_value() and abs(d) < 2**63 else None


def date_ymd(v):
    m = v and re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", v)
    if not m:
        return None
    try:
        return datetime.date(*map(int, m.groups()))
    except ValueError:
        return None


def ts_iso(v):
    m = v and re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", v)
    if not m:
        return None
    try:
        return datetime.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def lines(path, fields):
    df = pd.read_parquet(path)
    df = df.drop_duplicates(["file_name", "line_no"]).sort_values(["batch_no", "file_name", "line_no"])
    for f in fields:
        df[f] = [missing(v) for v in df[f]]
    return df


def clean_players(sf):
    df = lines(f"{sf}/player_feed.parquet", ["player_id", "username", "email", "registration_date", "country", "level"])
    seen_id, seen_name, out = set(), set(), []
    kept = []
    for r in df.itertuples(index=False):
        pid = whole(r.player_id)
        if pid in seen_id:
            continue
        seen_id.add(pid)
        kept.append((pid, r))
    # the sample for the column's format is the first non-null date among id-kept lines (ISO here)
    assert date_ymd(next(r.registration_date for _, r in kept if r.registration_date is not None))
    for pid, r in kept:
        name = r.username.strip(STRIP) if r.username is not None else None
        if name in seen_name:
            continue
        seen_name.add(name)
        email = r.email if r.email is not None and "@" in r.email else None
        out.append((pid, name, email, date_ymd(r.registration_date), r.country, r.level))
    return out


def clean_scores(sf, survivors):
    df = lines(f"{sf}/score_feed.parquet",
               ["score_id", "player_id", "game", "score", "duration_minutes", "played_at", "platform"])
    seen, out = set(), []
    for r in df.itertuples(index=False):
        if r.score_id in seen:
            continue
        seen.add(r.score_id)
        score, pid = number(r.score), whole(r.player_id)
        if score is None or score <= 0 or pid not in survivors:
            continue
        out.append((r.score_id, pid, r.game, score, r.duration_minutes, ts_iso(r.played_at), r.platform))
    return out


def test_clean_players_and_scores_match_row_by_row_rules(spark, sf_small):
    want_p = clean_players(sf_small)
    got_p = [tuple(r) for r in jobs.clean_players(spark, sf_small).collect()]
    assert sorted(got_p, key=repr) == sorted(want_p, key=repr)
    survivors = {p[0] for p in want_p if p[0] is not None}
    want_s = clean_scores(sf_small, survivors)
    got_s = [tuple(r) for r in jobs.clean_scores(spark, sf_small).collect()]
    assert sorted(got_s, key=repr) == sorted(want_s, key=repr)


def _int32_problem(v, rounded=False):
    x = number(v) if v is not None else None
    if v is None:
        return False
    if rounded:
        if x is None:
            return False
        r = float(int(abs(x) + 0.5)) * (1 if x >= 0 else -1)
        return not (-2**31 <= r <= 2**31 - 1)
    if x is None:
        return True
    t = float(int(x))
    return not (-2**31 <= t <= 2**31 - 1)


def test_column_bounds_match_row_by_row_rules(spark, sf_small):
    want = set()
    players = lines(f"{sf_small}/player_feed.parquet",
                    ["player_id", "username", "email", "registration_date", "country", "level"])
    for r in players.itertuples(index=False):
        for c, n in (("username", 100), ("email", 200), ("country", 100)):
            if getattr(r, c) is not None and len(getattr(r, c)) > n:
                want.add(("player_feed", r.file_name, r.line_no, c, getattr(r, c)))
        for c in ("player_id", "level"):
            if _int32_problem(getattr(r, c)):
                want.add(("player_feed", r.file_name, r.line_no, c, getattr(r, c)))
    scores = lines(f"{sf_small}/score_feed.parquet",
                   ["score_id", "player_id", "game", "score", "duration_minutes", "played_at", "platform"])
    for r in scores.itertuples(index=False):
        for c, n in (("score_id", 20), ("game", 100), ("platform", 50)):
            if getattr(r, c) is not None and len(getattr(r, c)) > n:
                want.add(("score_feed", r.file_name, r.line_no, c, getattr(r, c)))
        if _int32_problem(r.duration_minutes):
            want.add(("score_feed", r.file_name, r.line_no, "duration_minutes", r.duration_minutes))
        if _int32_problem(r.score, rounded=True):
            want.add(("score_feed", r.file_name, r.line_no, "score", r.score))
    got = {tuple(r) for r in jobs.check_column_bounds(spark, sf_small).collect()}
    assert got == want


def test_late_arrivals_match_row_by_row_rules(spark, sf_small):
    df = lines(f"{sf_small}/score_feed.parquet",
               ["score_id", "player_id", "game", "score", "duration_minutes", "played_at", "platform"])
    epoch = datetime.datetime(2024, 1, 1)
    seen, want = set(), set()
    for r in df.itertuples(index=False):
        if r.score_id in seen:
            continue
        seen.add(r.score_id)
        t = ts_iso(r.played_at)
        if t is None:
            continue
        week = (t - epoch) // datetime.timedelta(days=7) + 1
        if r.batch_no > week:
            want.add((r.score_id, r.batch_no, t, r.batch_no - week))
    got = {tuple(r) for r in jobs.late_arrivals(spark, sf_small).collect()}
    assert got == want


def test_primary_keys_and_parse_failures_match_row_by_row_rules(spark, sf_small):
    import unicodedata
    from collections import Counter

    def fold(v):
        # case- and accent-blind key for the plain ASCII-and-Latin ids of these tables
        return "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.combining(ch)).lower()

    pf = lines(f"{sf_small}/player_feed.parquet",
               ["player_id", "username", "email", "registration_date", "country", "level"])
    sf = lines(f"{sf_small}/score_feed.parquet",
               ["score_id", "player_id", "game", "score", "duration_minutes", "played_at", "platform"])
    ps = pd.read_parquet(f"{sf_small}/player_store.parquet")
    ss = pd.read_parquet(f"{sf_small}/score_store.parquet")
    want = set()
    for table, keys in (("player_feed", [whole(v) for v in pf.player_id]), ("player_store", list(ps.player_id))):
        for k, n in Counter(keys).items():
            if k is None or n > 1:
                want.add((table, None if k is None else str(int(k)), n))
    for table, ids in (("score_feed", list(sf.score_id)), ("score_store", list(ss.scores_id))):
        groups = {}
        for v in ids:
            groups.setdefault(None if v is None else fold(v), []).append(v)
        for k, vs in groups.items():
            if k is None or len(vs) > 1:
                want.add((table, None if k is None else min(vs), len(vs)))
    got = {tuple(r) for r in jobs.check_primary_keys(spark, sf_small).collect()}
    assert got == want

    failures = {tuple(r) for r in jobs.parse_failure_summary(spark, sf_small).collect()}
    def count(values, ok):
        present = [v for v in values if v is not None]
        return len(present), sum(1 for v in present if not ok(v))
    assert failures == {
        ("player_feed", "registration_date", *count(pf.registration_date, date_ymd)),
        ("player_feed", "email", *count(pf.email, lambda v: "@" in v)),
        ("score_feed", "score", *count(sf.score, lambda v: number(v) is not None)),
        ("score_feed", "played_at", *count(sf.played_at, ts_iso)),
    }


def test_rejected_scores_and_orphan_categories_match_row_by_row_rules(spark, sf_small):
    from collections import Counter
    survivors = {p[0] for p in clean_players(sf_small) if p[0] is not None}
    pf = lines(f"{sf_small}/player_feed.parquet", ["player_id"])
    in_feed = {whole(v) for v in pf.player_id} - {None}
    in_store = set(pd.read_parquet(f"{sf_small}/player_store.parquet").player_id)
    df = lines(f"{sf_small}/score_feed.parquet",
               ["score_id", "player_id", "game", "score", "duration_minutes", "played_at", "platform"])
    seen, want, orphans = set(), set(), Counter()
    for r in df.itertuples(index=False):
        if r.score_id in seen:
            want.add((r.file_name, r.line_no, r.score_id, r.player_id, "duplicate_id"))
            continue
        seen.add(r.score_id)
        s = number(r.score)
        if s is None or s <= 0:
            want.add((r.file_name, r.line_no, r.score_id, r.player_id, "bad_score"))
            continue
        pid = whole(r.player_id)
        if pid not in survivors:
            want.add((r.file_name, r.line_no, r.score_id, r.player_id, "orphan"))
            orphans["unreadable" if pid is None else "dropped_in_cleaning" if pid in in_feed
                    else "stored_only" if pid in in_store else "unknown"] += 1
    assert {tuple(r) for r in jobs.rejected_scores(spark, sf_small).collect()} == want
    assert {tuple(r) for r in jobs.orphan_scores(spark, sf_small).collect()} == set(orphans.items())
