"""Jobs that stop at bad records, on a made-up log without any; and bets in folders by day."""

import datetime as dt

import pytest

from goalline.plans import apps, logs
from goalline.sources.logs import InvalidRecordError
from tests.helpers import duck_rows, rows
from tests.logs_builder import T, bet, bet_log, score, score_log

BETS = [bet("ann", "a-b", "H", 10, 1.25, T), bet("bo", "a-b", "A", 7, 2.5, T + 1), bet("ann", "c-d", "D", 3)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def write(name, bets):
        path = str(tmp_path_factory.mktemp(name))
        log = bet_log(spark, bets)
        log.unionByName(log.limit(1)).write.parquet(f"{path}/bet_log.parquet")
        score_log(spark, [score("a-b", 0, 0, T)]).write.parquet(f"{path}/score_log.parquet")
        return path
    return {"valid": write("valid", BETS), "bad": write("bad", [*BETS, b"{"])}


def test_valid_log_passes_and_copies_count_once(spark, folder):
    checked = logs.validate_bets_strict(spark, folder["valid"])
    assert checked.count() == 3 and rows(checked) == rows(logs.read_bets(spark, folder["valid"]), checked.columns)
    gains = apps.gain_app(spark, folder["valid"])
    assert sorted((bytes(r.key).decode(), int(bytes(r.value))) for r in gains.select("key", "value").collect()) == [
        ("a-b:A", 18), ("a-b:H", 13), ("c-d:D", 0)]


def test_service_reads_tables_that_are_folders(spark, folder):
    topics = apps.betting_service(spark, folder["valid"])
    assert rows(topics) == duck_rows(folder["valid"], apps.BETTING_SERVICE_SQL, topics.columns, "/*.parquet")


@pytest.mark.parametrize("job", [logs.validate_bets_strict, apps.gain_app])
def test_bad_record_is_named(spark, folder, job):
    with pytest.raises(InvalidRecordError, match="partition 0 offset 3"):
        job(spark, folder["bad"])


def test_each_bet_lies_in_the_folder_of_its_day(spark, data_dir):
    for _ in range(2):
        found = logs.bets_by_day_folder(spark, data_dir)
        days = found.select("event_date", "timestamp").distinct().collect()
        assert days and all(r.event_date == dt.datetime.fromtimestamp(r.timestamp / 1000, dt.timezone.utc).date() for r in days)
        bets = logs.read_bets(spark, data_dir)
        assert rows(found, bets.columns) == rows(bets)
        day = days[0].event_date
        assert f"event_date={day}" in " ".join(found.where(found.event_date == day).inputFiles())
