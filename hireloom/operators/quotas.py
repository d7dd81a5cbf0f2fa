"""Fill per-question or per-run quotas while requesting only the missing records from a paid model."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from hireloom.operators.generation import (
    Writer,
    build_first_attempts,
    replicate,
    with_levels,
)
from hireloom.operators.ordered import (
    OrderedGroups,
    max_before,
    get_nth_key,
    row_number,
    sum_before,
)
from hireloom.presets import INSTRUCTION, Preset
from hireloom.runtime import (
    checkpoint,
    observe_row_count,
    create_empty_df,
    stage,
    stage_with_count,
    store,
)
from hireloom.sources import filesystem

MAX_ROUNDS = 10
# Estimated upper bound on the candidates needed per record. Does not affect results.
CANDIDATES_PER_RECORD = 1.5
TURNS_AT_ONCE = 20_000

_CANDIDATE_ORDER = ["question_id", "level"]
_ROUND_SCHEMA = (
    "question_id bigint, question string, rounds int, attempts int, records int, "
    "fresh array<struct<attempt: bigint, answer: string, feedback: string>>"
)
_WAVE_SCHEMA = (
    "question_id bigint, level int, attempt bigint, question string, answer string, "
    "feedback string, wave int"
)


@dataclass(frozen=True)
class QuotaRun:
    """The persisted output of `fill_quota`: one row per question for each round it took part in."""

    rounds: DataFrame
    quota: int

    def records(self) -> DataFrame:
        """Return every successful attempt with its question, answer and feedback."""
        return self.rounds.select("question_id", "question", inline("fresh"))

    def summary(self) -> DataFrame:
        """Return each question's round, attempt and record counts, shortfall and successful attempt numbers."""
        return self.rounds.groupBy("question_id").agg(
            *(F.max(name).alias(name) for name in ("rounds", "attempts", "records")),
            (self.quota - F.max("records")).alias("shortfall"),
            sort_array(flatten(collect_list("fresh.attempt"))).alias("kept_attempts"),
        )


def fill_quota(
    questions: DataFrame,
    writer: Writer,
    folder: str,
    quota: int = INSTRUCTION.samples,
    max_rounds: int = MAX_ROUNDS,
) -> QuotaRun:
    """Run instruction attempts in rounds until each question has `quota` successes.

    Each round makes one attempt per missing record. `max_rounds` bounds the run in case a question
    always fails. Rounds are persisted in `folder`, so a rerun with the same questions and folder
    resumes after the last completed round.
    """
    if min(quota, max_rounds) < 1:
        raise ValueError(
            f"quota and rounds must be at least 1, not {quota} and {max_rounds}"
        )
    spark = questions.sparkSession
    reader = spark.read.schema(_ROUND_SCHEMA)
    is_below_quota = col("records") < quota
    pending_df = questions.select(
        "question_id", "question", lit(0).alias("attempts"), lit(0).alias("records")
    )
    round_paths = []
    writer = writer.prepared_for("attempt", "question_id")
    for round_number in range(1, max_rounds + 1):
        round_paths.append(f"{folder}/round-{round_number:04d}")
        if filesystem.is_done(spark, round_paths[-1]):
            pending_df = reader.parquet(filesystem.literal(round_paths[-1])).filter(
                is_below_quota
            )
            pending_count = pending_df.count()
        else:
            round_df, get_pending_count = observe_row_count(
                _run_round(pending_df, writer, quota, round_number), is_below_quota
            )
            pending_df = store(round_df, round_paths[-1]).filter(is_below_quota)
            filesystem.mark_done(spark, round_paths[-1])
            pending_count = get_pending_count()
        if not pending_count:
            break
    return QuotaRun(reader.parquet(*map(filesystem.literal, round_paths)), quota)


def _run_round(
    pending_df: DataFrame, writer: Writer, quota: int, round_number: int
) -> DataFrame:
    shortfall = quota - col("records")
    attempts = replicate(pending_df, shortfall, "step").select(
        "question_id",
        "question",
        (col("attempts") + col("step")).cast("bigint").alias("attempt"),
    )
    # Each earlier round made between one and `quota` attempts, which bounds this round's attempt numbers.
    in_attempt_range = col("attempt").between(
        1 if round_number == 1 else quota + round_number - 1, quota * round_number
    )
    successes = writer.run(with_levels(attempts, INSTRUCTION), in_attempt_range).select(
        "question_id", struct("attempt", "answer", "feedback").alias("success")
    )
    return (
        pending_df.unionByName(successes, allowMissingColumns=True)
        .groupBy("question_id")
        .agg(
            F.max("question").alias("question"),
            lit(round_number).alias("rounds"),
            F.max(col("attempts") + shortfall).alias("attempts"),
            (F.max("records") + count("success")).cast("int").alias("records"),
            collect_list("success").alias("fresh"),
        )
    )


def get_first_successes(
    questions: DataFrame, preset: Preset, writer: Writer, folder: str, target: int
) -> DataFrame:
    """Return the first `target` successful candidates in question and level order.

    A live model is called in waves, which are persisted in `folder`. For a recorded model, an initial
    range of candidates is read that is expected to suffice. If it falls short, later successes are
    counted to find the key of the last record, and replies are read only up to that key.
    """
    if writer.model.recorded is None:
        return (
            run_waves(questions, preset, writer, folder, target)
            .dropna(subset="feedback")
            .drop("wave")
        )
    candidates = build_first_attempts(questions, preset)
    order_by = _CANDIDATE_ORDER

    def get_successes(predicate: Column) -> DataFrame:
        return writer.run(candidates.filter(predicate), predicate)

    in_initial_range = _candidates_up_to(
        get_nth_key(candidates, order_by, math.ceil(CANDIDATES_PER_RECORD * target))
    )
    initial_df, initial_count = stage_with_count(get_successes(in_initial_range))
    if initial_count >= target:
        return initial_df.filter(
            _candidates_up_to(get_nth_key(initial_df, order_by, target))
        )
    return initial_df.unionByName(
        get_successes(
            ~in_initial_range
            & _candidates_up_to(
                get_nth_key(
                    get_successes(~in_initial_range), order_by, target - initial_count
                )
            )
        )
    )


def run_waves(
    questions: DataFrame, preset: Preset, writer: Writer, folder: str, target: int
) -> DataFrame:
    """Attempt candidates in question and level order until `target` of them have succeeded.

    Each wave attempts one candidate per missing record, so nothing is requested beyond the last record.
    Waves are persisted in `folder`. Returns the attempted candidates with their `wave`; `answer` and
    `feedback` are null where the attempt failed.
    """
    spark = questions.sparkSession
    order_by = _CANDIDATE_ORDER
    pending_df = candidates = build_first_attempts(
        questions.select("question_id", "question"), preset
    )
    if writer.model.recorded is not None and target > 0:
        records = get_first_successes(questions, preset, writer, folder, target)
        return store(
            _reconstruct_waves(candidates.drop("preset"), records, target),
            f"{folder}/waves",
        )
    wave_paths, shortfall = [], target
    while shortfall > 0:
        if (last_key := get_nth_key(pending_df, order_by, shortfall)) is None:
            break
        wave_df = pending_df.filter(_candidates_up_to(last_key))
        pending_df = candidates.filter(~_candidates_up_to(last_key))
        replies = writer.run(wave_df).select(*order_by, "answer", "feedback")
        attempted_df = wave_df.drop("preset").join(replies, order_by, "left")
        wave_paths.append(f"{folder}/wave-{len(wave_paths) + 1:06d}")
        attempted_df, get_success_count = observe_row_count(
            attempted_df.withColumn("wave", lit(len(wave_paths))), isnotnull("feedback")
        )
        store(attempted_df, wave_paths[-1])
        shortfall -= get_success_count()
    if not wave_paths:
        return create_empty_df(spark, _WAVE_SCHEMA)
    return spark.read.schema(_WAVE_SCHEMA).parquet(*map(filesystem.literal, wave_paths))


def _reconstruct_waves(
    candidates: DataFrame, records: DataFrame, target: int
) -> DataFrame:
    """Reconstruct the waves that produce the known `records`, without running a Spark job per wave.

    Wave size is constant between two records, so a candidate's wave can be derived from the last
    preceding wave that produced a record.
    """
    order_by = _CANDIDATE_ORDER
    records = stage(records.select(*order_by, "answer", "feedback"))
    record_count, last_key = records.agg(count("*"), F.max(struct(*order_by))).first()
    attempted_df = (
        candidates.filter(_candidates_up_to(last_key))
        if record_count == target
        else candidates
    )
    attempted_df, get_row_count = observe_row_count(
        attempted_df.join(records, order_by, "left")
    )
    attempted_df = checkpoint(attempted_df)
    is_success = isnotnull("feedback")
    global_window = OrderedGroups(attempted_df, (), order_by, get_row_count())
    numbered_df = checkpoint(
        global_window.annotate(
            attempted_df, stored=True, turn=row_number(), earlier=sum_before(is_success)
        )
    )
    successful_waves = attempted_df.sparkSession.createDataFrame(
        _iter_successful_waves(numbered_df.filter(is_success), target),
        "turn bigint, known struct<wave: bigint, end: bigint>",
    )
    annotated_df = global_window.annotate(
        numbered_df.join(successful_waves, "turn", "left"),
        last=max_before(col("known")),
    )
    wave_offset = greatest(
        ceil((col("turn") - zeroifnull("last.end")) / (target - col("earlier"))), lit(0)
    )
    return annotated_df.select(
        *attempted_df.columns,
        (zeroifnull("last.wave") + wave_offset).cast("int").alias("wave"),
    )


def _iter_successful_waves(
    records: DataFrame, target: int
) -> Iterator[tuple[int, tuple[int, int]]]:
    """Yield `(first record's turn, (wave number, wave's last turn))` for each wave that produces a record.

    Turns (candidate row numbers) are fetched in pages that start after the current wave's last turn,
    which skips most rows of a large wave.
    """
    wave = wave_end = 0
    while (
        page := records.filter(col("turn") > wave_end)
        .select("turn", "earlier")
        .orderBy("turn")
        .take(TURNS_AT_ONCE)
    ):
        for turn, prior_successes in page:
            if turn > wave_end:
                wave_offset = math.ceil((turn - wave_end) / (target - prior_successes))
                wave = wave + wave_offset
                wave_end = wave_end + wave_offset * (target - prior_successes)
                yield turn, (wave, wave_end)


def _candidates_up_to(last: Row | None) -> Column:
    """Build a filter for candidates through `last`, as an id range that scans can prune by; false if None."""
    if last is None:
        return lit(False)
    question_id = col("question_id")
    within_level_bound = (question_id < last.question_id) | (col("level") <= last.level)
    return (question_id <= last.question_id) & within_level_bound
