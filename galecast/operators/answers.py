"""Model answers on demand: ask only what no stored answer settles, and keep what was asked.

Stored replies and answers asked earlier are read first. The prompts that none
of them settles are asked in rounds, and each round's answers are kept as soon
as they are complete. A run that stops half-way therefore asks no settled
prompt again, and neither does the next one.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.config import HISTORY_START_YEAR, KEY, RECENT_HOURS
from galecast.functions.columns import utc_date
from galecast.operators.history import county_history_summary
from galecast.operators.inference import GenerationOptions, generate_text
from galecast.operators.replies import CLASSIFICATION, accept_repeated_keys, latest_model_outputs, strict_bool, typed_answer
from galecast.operators.profile import classify_profile
from galecast.operators.reports import activity_at
from galecast.operators.text import risk_context, risk_summary
from galecast.sources.tables import AppendLog

ALERTS = {"abnormal_activity": "has_abnormal_activity", "customer_alert": "customer_alert_needed"}
TASKS = ["narrative", "classification", *ALERTS]

PREDICTION_COLUMNS = [*KEY, "risk_narrative", *CLASSIFICATION.names, *ALERTS.values(), "current_activity_level",
                      "new_answers"]


def is_usable(task="task", text="text"):
    """Whether a text settles its task: a narrative in words, a typed risk score, or TRUE or FALSE."""
    t = F.col(task)
    settled = (F.when(t == "narrative", F.length(text) > 0)
               .when(t == "classification", typed_answer(text, CLASSIFICATION)["risk_score"].isNotNull())
               .when(t.isin(*ALERTS), strict_bool(text).isNotNull()))
    return F.coalesce(settled, F.lit(False))


def county_prompts(assessment: DataFrame, classification: DataFrame, alerts: DataFrame) -> DataFrame:
    """(county triple, task, prompt): every question that the prediction table rests on, one row each."""
    questions = [(assessment, "narrative", "underwriting_prompt"), (classification, "classification", "prompt"),
                 *[(alerts, task, f"{task}_prompt") for task in ALERTS]]
    out = None
    for table, task, prompt in questions:
        part = table.select(*KEY, F.lit(task).alias("task"), F.col(prompt).alias("prompt"))
        out = part if out is None else out.unionByName(part)
    return out


class AnswerStore:
    """Answers given by a model, with the prompts that produced them, kept round by round under ``root``."""

    SCHEMA = ", ".join(f"{c} string" for c in [*KEY, "task", "prompt", "text", "generation_status"])

    def __init__(self, spark, root: str):
        self.spark, self.log = spark, AppendLog(spark, root)

    def answers(self, after: int | None = None) -> DataFrame:
        """All kept answers, or those of the rounds after ``after``."""
        found = self.log.read(self.SCHEMA, after=after)
        return found if found is not None else self.spark.createDataFrame([], self.SCHEMA)

    def settled(self) -> DataFrame:
        """(county triple, task, text): one usable answer for each question that has any."""
        return self.answers().where(is_usable()).groupBy(*KEY, "task").agg(F.max("text").alias("text"))

    def last_round(self) -> int:
        return max(self.log.batches(), default=-1)

    def ask(self, prompts: DataFrame, backend, options: GenerationOptions | None = None,
            round_prompts: int = 50_000) -> None:
        """Send ``prompts`` to the model, about ``round_prompts`` at a time, and keep each round's answers."""
        rounds = -(-prompts.count() // round_prompts)
        first = self.last_round() + 1
        for r in range(rounds):
            part = prompts.where(F.pmod(F.xxhash64(*KEY, "task"), F.lit(rounds)) == r)
            answered = generate_text(part, "prompt", backend, options, output_col="text")
            self.log.append(answered.select(*KEY, "task", "prompt", "text", "generation_status"), first + r)


def settled_replies(reply_texts: DataFrame) -> DataFrame:
    """(county triple, task, text) of the latest stored replies that are usable."""
    return latest_model_outputs(reply_texts).where(is_usable()).select(*KEY, "task", "text")


def refresh_predictions(profile: DataFrame, prompts: DataFrame, stored: DataFrame, store: AnswerStore, backend,
                        options: GenerationOptions | None = None, round_prompts: int = 50_000) -> DataFrame:
    """The prediction table of all counties of ``profile``, after asking what is still open.

    ``prompts`` comes from ``county_prompts`` and ``stored`` from
    ``settled_replies``; a stored reply goes before an answer in ``store``.
    ``new_answers`` counts the questions asked about a county in this run. A
    failed call leaves its columns NULL, and its alert FALSE, until the next run
    asks again. The caller passes written tables, since each is read more than once.
    """
    accept_repeated_keys(profile.sparkSession)
    question = [*KEY, "task"]
    known = stored.unionByName(store.settled().join(stored, question, "left_anti"))
    before = store.last_round()
    store.ask(prompts.join(known, question, "left_anti"), backend, options, round_prompts)
    asked = store.answers(after=before).select(*question, "text", F.lit(1).alias("new"))
    answers = known.withColumn("new", F.lit(0)).unionByName(asked)
    by_county = answers.groupBy(*KEY).agg(
        *[F.max(F.when(F.col("task") == task, F.col("text"))).alias(task) for task in TASKS],
        F.sum("new").cast("int").alias("new_answers"))
    rows = profile.select(*KEY, "current_activity_level").join(by_county, KEY, "left").withColumn(
        "classification", typed_answer("classification", CLASSIFICATION))
    return rows.withColumns({
        "risk_narrative": F.col("narrative"),
        **{f: F.col("classification")[f] for f in CLASSIFICATION.names},
        **{column: F.coalesce(strict_bool(task), F.lit(False)) for task, column in ALERTS.items()},
        "new_answers": F.coalesce("new_answers", F.lit(0)),
    }).select(PREDICTION_COLUMNS)


# The facts that each task's prompt states and that change with time.
PROMPT_FACTS = {
    "narrative": ["risk_context", "year"],
    "monitoring": ["activity", "severe", "risk_summary", "year"],
    "classification": ["activity", "volatility_category"],
    "abnormal_activity": ["activity", "severe", "annual_event_frequency"],
    "customer_alert": ["severe"],
    "increasing_risk": ["recent_5yr_damage"],
}


def county_facts(moments: DataFrame, history: DataFrame, reports: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """(county triple, ``at``, ``facts``): what prompts say about a county, as it stood at each moment."""
    active = activity_at(reports, moments.select(F.col("county_name").alias("county"), "state", "at"), hours)
    moments = moments.withColumn("_year", F.year(utc_date("at")))
    # Lifetime figures change with the calendar year only; answers span few years.
    years = sorted(r[0] for r in moments.select("_year").distinct().collect()) or [HISTORY_START_YEAR]
    moments = moments.join(
        active.withColumnRenamed("county", "county_name"), ["county_name", "state", "at"]).withColumnsRenamed(
        {"reports": "current_activity_level", "severe_reports": "current_severe_threats"})
    parts = []
    for year in years:
        clock = datetime(year, 1, 1, tzinfo=timezone.utc)
        seen = classify_profile(
            county_history_summary(history, clock).join(moments.where(F.col("_year") == year), KEY), clock)
        parts.append(seen.select(*KEY, "at", F.struct(
            F.col("current_activity_level").alias("activity"), F.col("current_severe_threats").alias("severe"),
            F.col("preliminary_risk_classification").alias("zone"), F.col("_year").alias("year"),
            risk_context().alias("risk_context"), risk_summary().alias("risk_summary"), "volatility_category",
            "annual_event_frequency", "recent_5yr_damage").alias("facts")))
    return reduce(DataFrame.unionByName, parts)


def stale_model_answers(latest: DataFrame, history: DataFrame, reports: DataFrame, now: datetime) -> DataFrame:
    """Each stored answer with its county's activity and zone when it was asked and ``now``.

    ``stale`` tells whether a fact that the task's prompt states has changed in
    between, so that the same question would read differently today.
    """
    asked = latest.select(*KEY, "task", "requested_at")
    moments = asked.select(*KEY, F.col("requested_at").alias("at")).unionByName(
        asked.select(*KEY, F.lit(now).alias("at"))).distinct()
    facts = county_facts(moments, history, reports)
    then = facts.withColumnsRenamed({"at": "requested_at", "facts": "_then"})
    today = facts.where(F.col("at") == F.lit(now)).select(*KEY, F.col("facts").alias("_now"))
    stale = F.lit(False)
    for task, names in PROMPT_FACTS.items():
        same = F.struct(*[f"_then.{n}" for n in names]).eqNullSafe(F.struct(*[f"_now.{n}" for n in names]))
        stale = F.when(F.col("task") == task, ~same).otherwise(stale)
    return asked.join(then, [*KEY, "requested_at"]).join(today, KEY).select(
        *KEY, "task", "requested_at",
        *[F.col(f"{side}.{fact}").alias(f"{fact}{side}") for fact in ("activity", "severe", "zone")
          for side in ("_then", "_now")],
        stale.alias("stale"))
