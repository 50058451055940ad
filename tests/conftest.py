import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="ludex-test-ckpt-")
        session.sparkContext.setCheckpointDir(folder)
        try:
            session.conf.set("spark.checkpoint.dir", folder)
        except Exception:
            pass
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.001")


PLAYER_COLS = "batch_no int, file_name string, line_no int, player_id string, username string, email string, " \
              "registration_date string, country string, level string"
SCORE_COLS = "batch_no int, file_name string, line_no int, score_id string, player_id string, game string, " \
             "score string, duration_minutes string, played_at string, platform string"


def players_df(spark, rows):
    """Raw player lines: (line_no, player_id, username, email, registration_date, country, level)."""
    return spark.createDataFrame([(1, "players/a.csv", r[0], *r[1:]) for r in rows], PLAYER_COLS)


def scores_df(spark, rows):
    """Raw score lines: (line_no, score_id, player_id, game, score, duration, played_at, platform)."""
    return spark.createDataFrame([(1, "scores/a.csv", r[0], *r[1:]) for r in rows], SCORE_COLS)
