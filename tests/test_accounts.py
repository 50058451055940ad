"""Accounts and records over made-up players and sessions, compared with plain Python."""

import datetime
import random
from collections import defaultdict

import pytest

from ludex.plans import accounts, records
from ludex.sources.feeds import PLAYER_FIELDS, as_lines
from tests.conftest import PLAYER_COLS

SCORES = "scores_id string, player_id bigint, game string, score int, duration_minutes int, " \
         "played_at timestamp_ntz, platform string"
PLAYERS = "player_id bigint, username string, email string, registration_date date, country string, level int"
START = datetime.datetime(2024, 3, 30, 22)
MINUTE = datetime.timedelta(minutes=1)
PLATFORMS = {"PC": "pc", " pc ": "pc", "Pç": "pc", "Mobile": "mobile", "mobile ": "mobile", "Web": "web", None: None}
GAMES = {"Écho": "echo", "echo": "echo", "Go": "go", "go ": "go ", None: None}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = []
    for i in range(1200):
        at = None if i % 40 == 0 else START + rng.randint(0, 6000) * MINUTE
        out.append((f"S{i}", rng.choice([7, rng.randint(1, 90)]), rng.choice(list(GAMES)), rng.randint(0, 900) + i // 4,
                    rng.choice([None, 0, -5, 1, rng.randint(1, 60), rng.randint(1, 3000)]), at, rng.choice(list(PLATFORMS))))
    return out


def test_sharing_counts_each_minute_once(spark, rows):
    running = defaultdict(lambda: defaultdict(set))
    for _, player, _, _, minutes, at, platform in rows:
        if at and platform and (minutes or 0) > 0:
            for m in range(minutes):
                running[player][at + m * MINUTE].add(PLATFORMS[platform])
    expected = {}
    for player, moments in running.items():
        shared = [m for m, on in moments.items() if len(on) > 1]
        if shared:
            expected[player] = (min(shared), float(len(shared)), float(len(moments)))
    got = {r.player_id: tuple(r)[1:] for r in accounts.account_sharing(spark.createDataFrame(rows, SCORES)).collect()}
    assert len(expected) > 10 and got == expected


def test_records_rise_until_they_are_beaten(spark, rows):
    games, expected = defaultdict(list), set()
    for i, player, game, score, _, at, _ in rows:
        if game is not None and at:
            games[GAMES[game]].append((at, -score, i, player, game))
    for played in games.values():
        found, label = [], min(r[4] for r in played)
        for at, minus, i, player, _ in sorted(played):
            if not found or -minus > found[-1][3]:
                found.append((label, i, player, -minus, at))
        expected |= {(*r, after) for r, after in zip(found, [r[4] for r in found[1:]] + [None])}
    got = [tuple(r) for r in records.game_records(spark.createDataFrame(rows, SCORES)).select(
        "game", "scores_id", "player_id", "score", "set_at", "beaten_at").collect()]
    assert len(got) == len(expected) > 10 and set(got) == expected


def test_players_merge_by_address(spark):
    emails = ["Zoë@x.test", "zoe@x.test", "ZOË@X.test", "@x.test", "@X.test", "a@", "A@", "@", None, None,
              "b@x.test", "b@x.test ", " b@x.test", "ΑΣ@x.test", "ας@x.test", "ασ@x.test"]  # invented addresses
    players = spark.createDataFrame([(i, None, e, None, None, None) for i, e in enumerate(emails)], PLAYERS)
    got = {tuple(r) for r in accounts.player_merge(players).collect()}
    assert got == {(0, 0), (2, 0), (13, 13), (14, 13), (15, 13)}


def test_every_column_takes_its_latest_usable_value(spark):
    lines = [
        (1, "a", 2, "1", " ann ", "a@x", "2021-02-03", "Peru", "4"),
        (2, "b", 3, "01", "\t", "none", "31/02/2021", "NA", "x"),          # nothing usable
        (2, "b", 4, "1.0", "ann2", None, "3/4/2021", None, "5.9"),
        (2, "b", 5, "1", "ann3", "b@x", "2020-01-01", "c" * 101, "3e9"),     # later in the same drop
        (1, "a", 3, "2", "b" * 101, "@" * 201, None, None, "-7.9"),
        (1, "a", 4, "3000000000", "far", None, None, None, None),             # beyond 32 bits
        (1, "a", 5, None, "none", None, None, None, None),
    ]
    stored = [(2, "bob", "bob@x", None, "Chad", 1), (9, None, None, datetime.date(2020, 5, 6), None, None)]
    got = {tuple(r) for r in accounts.complete_players(
        as_lines(spark.createDataFrame(lines, PLAYER_COLS), PLAYER_FIELDS), spark.createDataFrame(stored, PLAYERS)).collect()}
    assert got == {
        (1, "ann2", "b@x", datetime.date(2021, 4, 3), "Peru", 5),
        (2, "bob", "bob@x", None, "Chad", -7),
        (9, None, None, datetime.date(2020, 5, 6), None, None),
    }
