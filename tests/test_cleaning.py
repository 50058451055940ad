from pyspark.sql import functions as F

from ludex.operators import cleaning, conform
from ludex.sources.feeds import PLAYER_FIELDS, SCORE_FIELDS, as_lines, distinct_lines
from tests.conftest import players_df, scores_df


def clean_p(spark, rows):
    return cleaning.clean_players(as_lines(players_df(spark, rows), PLAYER_FIELDS))


def test_first_line_per_id_then_per_stripped_name(spark):
    rows = [
        (2, "1", "a", None, "2021-01-01", None, None),
        (3, "01", "b", None, None, None, None),      # same id as line 2
        (4, "2", "b", None, None, None, None),
        (5, "3", "\ta ", None, None, None, None),  # same stripped name as line 2
        (6, "4", "A", None, None, None, None),        # case differs: a new player
        (7, "1.0", "zzz", None, None, None, None),    # id 1 again
    ]
    got = {(r.player_id, r.username) for r in clean_p(spark, rows).collect()}
    assert got == {(1, "a"), (2, "b"), (4, "A")}


def test_dates_emails_and_copies(spark):
    rows = [
        (2, "1", "a", "a@x", "2021-04-09", "Pérou", "12.7"),
        (3, "2", "b", "b.x", "09/04/2021", "NA", "-5"),
        (4, "3", "c", "@", "2021-02-30", "", None),
        (4, "3", "c", "@", "2021-02-30", "", None),   # the same line re-sent
        (5, "4", "d", "", "2021", None, None),
    ]
    got = {r.player_id: r for r in clean_p(spark, rows).collect()}
    assert len(got) == 4
    assert got[1].registration_date.isoformat() == "2021-04-09"
    assert got[2].registration_date is None and got[2].email is None and got[2].country is None
    assert got[3].email == "@" and got[3].registration_date is None
    assert got[4].email is None and got[4].registration_date is None


def test_first_score_line_wins_before_validation(spark):
    players = as_lines(players_df(spark, [(2, "1", "a", None, None, None, None),
                                          (3, "2", "b", None, None, None, None)]), PLAYER_FIELDS)
    survivors = cleaning.surviving_ids(cleaning.clean_players(players))
    scores = as_lines(scores_df(spark, [
        (2, "S1", "1", "g", "-1", "5", "2024-01-01 10:00:00", "PC"),
        (3, "S1", "1", "g", "50", "5", "2024-01-01 10:00:00", "PC"),   # later duplicate of an invalid line
        (4, "S2", "01", "g", "0", "5", None, "PC"),
        (5, "S3", "1", "g", "NaN", "5", None, "PC"),
        (6, "S4", "1", "g", "1d", "5", None, "PC"),
        (7, "S5", "1", "g", "1e3", "4.7", "unknown", "PC"),
        (8, "S6", "2.0", "g", "2.5", None, None, None),
        (9, "S7", "1", "g", "0.4", None, None, None),
        (10, "S8", "99", "g", "10", None, None, None),                  # unknown player
        (11, "s5", "1", "g", "7", None, None, None),                    # other case: another id
    ]), SCORE_FIELDS)
    clean = cleaning.clean_scores(scores, survivors)
    got = {r.score_id: r for r in clean.collect()}
    assert set(got) == {"S5", "S6", "S7", "s5"}
    assert got["S5"].score == 1000.0 and got["S5"].played_at is None
    conformed = {r.scores_id: r for r in conform.conform_scores(clean).collect()}
    assert conformed["S6"].score == 3 and conformed["S7"].score == 0 and conformed["S5"].duration_minutes == 4


def test_rejected_plus_clean_equals_distinct_lines(spark):
    rows = [(2, "1", "a", None, None, None, None), (3, "1", "x", None, None, None, None),
            (4, "2", " a", None, None, None, None), (4, "2", " a", None, None, None, None),
            (5, None, "n", None, None, None, None), (6, "junk", "m", None, None, None, None)]
    lines = as_lines(players_df(spark, rows), PLAYER_FIELDS)
    rejected = {(r.line_no, r.reason) for r in cleaning.rejected_players(lines).collect()}
    clean = cleaning.clean_players(lines).count()
    assert rejected == {(3, "duplicate_id"), (4, "duplicate_username"), (6, "duplicate_id")}
    assert clean + len(rejected) == distinct_lines(lines).count()


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(i, str(i % 7), f"u{i % 5}", None, "2020-01-01", None, str(i)) for i in range(2, 60)]
    lines = as_lines(players_df(spark, rows), PLAYER_FIELDS)
    a = {tuple(r) for r in cleaning.clean_players(lines).collect()}
    b = {tuple(r) for r in cleaning.clean_players(lines.repartition(7).sortWithinPartitions(F.rand(3))).collect()}
    assert a == b


def test_violations_block_bad_batches(spark):
    rows = [(2, None, "a", None, None, None, "1"), (3, "2", "b", None, None, None, "abc"),
            (4, "4294967296", "c", None, None, None, "99999999999"), (5, "5", "x" * 101, None, None, None, "3")]
    clean = clean_p(spark, rows)
    got = {(r.key_value, r.column_name, r.problem) for r in conform.player_violations(clean).collect()}
    assert got == {(None, "player_id", "null_key"), ("2", "level", "not_a_number"),
                   ("4294967296", "player_id", "out_of_range"), ("4294967296", "level", "out_of_range"),
                   ("5", "username", "too_long")}
