"""Answers on demand, typed answers and replaced stage tables."""

import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galecast.config import KEY
from galecast.operators import inference, replies
from galecast.operators.answers import AnswerStore
from galecast.operators.reports import activity_at
from galecast.plans import jobs
from galecast.sources.tables import StageTables
from tests.conftest import rows_of


class Counting:
    """Made-up model that answers every prompt from its last paragraph and notes the prompts in files."""

    def __init__(self, folder, fail_on=None):
        self.folder, self.fail_on = folder, fail_on

    def generate(self, prompts, options=None):
        if self.fail_on and any(self.fail_on in p for p in prompts):
            raise RuntimeError("made-up outage")
        with tempfile.NamedTemporaryFile("w", dir=self.folder, delete=False) as f:
            f.write("prompt " * len(prompts))
        return inference.ExtractiveTextBackend().generate(prompts)


def asked(folder):
    return sum(len(f.read_text().split()) for f in Path(folder).iterdir())


@pytest.fixture(scope="module")
def refreshed(spark, root):
    return jobs.incremental_model_refresh(spark, root).cache()


def test_only_open_questions_are_asked(spark, root, refreshed):
    shared = [c for c in refreshed.columns if c != "new_answers"]
    stored = jobs.prediction_synthesis(spark, root).select(shared)
    settled = refreshed.where("new_answers = 0").select(KEY)
    assert rows_of(refreshed.where("new_answers = 0"), shared) == rows_of(stored.join(settled, KEY, "left_semi"), shared)
    assert refreshed.count() == stored.count() and refreshed.where("new_answers > 0").count() > 0
    assert refreshed.where("coalesce(risk_narrative, '') = '' OR risk_score IS NULL").count() == 0


def test_new_answers_are_those_of_the_rules(spark, root, refreshed):
    fields = ["risk_score", "risk_tier", "confidence_level", "primary_hazard", "premium_factor"]
    good = jobs.latest_model_outputs(spark, root).where("task = 'classification'").select(
        *KEY, *[v.alias(k) for k, v in replies.classification_fields().items()]).where("risk_score IS NOT NULL")
    missing = refreshed.join(good, KEY, "left_anti")
    rules = jobs.rule_risk_classifications(spark, root).join(missing.select(KEY), KEY, "left_semi")
    assert missing.count() > 0 and rows_of(missing, KEY + fields) == rows_of(rules, KEY + fields)


def test_a_second_run_asks_nothing(spark, root, refreshed, tmp_path):
    kept = str(tmp_path / "kept")
    first = jobs.incremental_model_refresh(spark, root, answers=kept)
    second = jobs.incremental_model_refresh(spark, root, answers=kept)
    same = [c for c in refreshed.columns if c != "new_answers"]
    assert first.where("new_answers > 0").count() > 0 and second.where("new_answers > 0").count() == 0
    assert rows_of(second, same) == rows_of(refreshed, same)


def test_a_stopped_run_keeps_its_finished_rounds(spark, tmp_path):
    prompts = spark.createDataFrame([(str(i), "c", "s", "narrative", f"question {i}") for i in range(40)],
                                    ", ".join(f"{c} string" for c in [*KEY, "task", "prompt"]))
    (tmp_path / "notes").mkdir()
    store = AnswerStore(spark, str(tmp_path / "kept"))

    stopped = AnswerStore(spark, str(tmp_path / "kept"))
    append, done = stopped.log.append, []

    def stop_after_two(df, batch):
        if len(done) == 2:
            raise KeyboardInterrupt
        done.append(append(df, batch))

    stopped.log.append = stop_after_two
    with pytest.raises(KeyboardInterrupt):
        stopped.ask(prompts, Counting(str(tmp_path / "notes")), round_prompts=10)
    kept = store.settled().count()
    assert 0 < kept < 40 and asked(str(tmp_path / "notes")) == kept
    store.ask(prompts.join(store.settled(), [*KEY, "task"], "left_anti"), Counting(str(tmp_path / "notes")),
              round_prompts=10)
    assert store.settled().count() == 40 and asked(str(tmp_path / "notes")) == 40


def test_failed_calls_leave_nulls(spark, root, tmp_path):
    out = jobs.incremental_model_refresh(spark, root, Counting(str(tmp_path), fail_on=" "))
    new = out.where("new_answers > 0")
    assert new.where("risk_narrative IS NULL OR risk_score IS NULL").count() > 0
    assert new.where("has_abnormal_activity IS NULL OR customer_alert_needed IS NULL").count() == 0


def test_sample_takes_whole_counties(spark, root, refreshed):
    some = jobs.incremental_model_refresh(spark, root, sample=0.4)
    assert 0 < some.count() < refreshed.count()
    assert set(rows_of(some)) <= set(rows_of(refreshed))


# Made-up answers, most of them damaged on purpose.
ANSWERS = {
    '{"n": 7e1, "name": "x", "odd name": 2.5, "list": [1, "2", 3.0], "inner": {"yes": true, "day": "2025-01-02"}}':
        (70, "x", 2.5, [1, None, 3], (True, "2025-01-02")),
    '{"n": "1", "name": 3, "list": {}}': (None, None, None, None, None),
    '{"n": 1, "n": 2}': (2, None, None, None, None),
    '{"n": 1.5, "inner": {"day": "soon"}}': (None, None, None, None, (None, "None")),
    '{"n": 1},"end"] junk': None, '{"n": 1} junk': None, '{"n": 1}}': None, '1,"n":2': None, "[1]": None, "": None,
}


def test_answers_are_typed_by_the_callers_schema(spark):
    schema = StructType.fromDDL(
        "n long, name string, `odd name` double, list array<long>, inner struct<yes: boolean, day: date>")

    class Canned:
        def generate(self, prompts, options=None):
            return [inference.wrap_response(p) for p in prompts]

    prompts = spark.createDataFrame([(a, 1) for a in ANSWERS], "prompt string, n int")
    got = {r["prompt"]: r for r in inference.generate_table(prompts, "prompt", Canned(), schema).collect()}
    for text, want in ANSWERS.items():
        row = got[text]
        inner = row["inner"] and (row["inner"]["yes"], str(row["inner"]["day"]))
        assert (row["n"], row["name"], row["odd name"], row["list"], inner) == (want or (None,) * 5), text


def test_typed_answers_about_documents(spark, root):
    out = jobs.batch_typed_generation(spark, root)
    texts = {r["doc_id"]: r["text"] for r in jobs.Tables(spark, root).documents().select("doc_id", "text").collect()}
    for r in out.collect():
        assert r["words"] == (None if texts[r["doc_id"]] is None else len(texts[r["doc_id"]].split()))


def test_reply_status_of_damaged_json(spark):
    whole = json.loads(inference.wrap_response("fine"))
    rows = [(1, json.dumps(whole), "OK"), (2, json.dumps(whole) + ',"end"] x', "UNREADABLE"),
            (3, '{"a": 1, "a": 2}', "EMPTY"), (4, json.dumps(whole)[:-1], "UNREADABLE"), (5, None, "FAILED")]
    table = spark.createDataFrame([(i, "", r) for i, r, _ in rows], "reply_id long, status string, response string")
    got = {r["reply_id"]: r["reply_status"] for r in replies.with_reply_status(table).collect()}
    assert got == {i: s for i, _, s in rows}


def test_stage_tables_are_replaced_only_when_complete(spark, tmp_path):
    stages = StageTables(spark, "/data/one", str(tmp_path))
    assert stages.read("profile") is None
    assert stages.replace("profile", spark.range(3)).count() == 3
    with pytest.raises(Exception, match="stopped"):
        stages.replace("profile", spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")))
    assert stages.read("profile").count() == 3
    stages.replace("profile", stages.read("profile").where("id > 0"))
    assert stages.read("profile").count() == 2


def test_jobs_replace_their_stage_tables(spark, root):
    stages = StageTables(spark, root)
    before = stages.table("enriched_location_master").current_version()
    jobs.enriched_location_master(spark, root)
    now = stages.table("enriched_location_master").current_version()
    assert now == (0 if before is None else before + 1)
    assert "preliminary_risk_classification" in stages.read("enriched_location_master").columns


def test_activity_keeps_running_totals(spark):
    """A frame that reaches to a county's last report would be added up anew for every report."""
    reports = spark.sql("SELECT 'ASH' AS county, 'OHIO' AS state, timestamp'2025-05-01 00:00:00' AS timestamp, "
                        "'SEVERE' AS severity_category")
    moments = spark.sql("SELECT 'ASH' AS county, 'OHIO' AS state, explode(array(timestamp'2025-05-02 00:00:00', "
                        "timestamp'2025-07-01 00:00:00')) AS at")
    out = activity_at(reports, moments)
    assert [r[3:] for r in out.orderBy("at").collect()] == [(1, 1), (0, 0)]
    assert "unboundedfollowing" not in out._jdf.queryExecution().toString().lower()
