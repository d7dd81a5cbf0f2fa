"""Generate answer and feedback records from questions: fan-out, prompt rendering and both model stages."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from hireloom import runtime
from hireloom.functions.text import has_text, render_template
from hireloom.operators.call_log import ATTEMPT_KEY
from hireloom.operators.models import Model
from hireloom.operators.ordered import sort_for_write
from hireloom.presets import ANSWER, FEEDBACK, PRESETS, Preset, Prompts

INSTRUCTION_TEXT = (
    "아래 질문과 답변을 읽고, 잘한 점과 고칠 점을 답변의 수준에 맞게 짚는 피드백을 "
    "정중한 말투로 500자 안에 써 주십시오."
)
# Template for the `input` column of an instruction record.
INPUT_LAYOUT = "질문: {question}\n답변: {answer}"


def filter_valid_questions(questions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `question_id`, `question` and `extra_columns` for the non-blank questions."""
    return questions.filter(has_text("question")).select(
        "question_id", "question", *extra_columns
    )


def blank_questions(questions: DataFrame) -> DataFrame:
    """Return the null or blank questions, which are never sent to a model, with the `reason`."""
    reason = when(isnull("question"), "no question").otherwise("only white space")
    return questions.filter(~has_text("question")).select(
        "question_id", "question", reason.alias("reason")
    )


def replicate(df: DataFrame, count: Column, index_column: str) -> DataFrame:
    """Repeat each row `count` times, numbered from 1 in `index_column`; drop it if `count` is below 1."""
    return df.withColumn(
        index_column, explode(when(count > 0, sequence(lit(1), count)))
    )


def with_levels(questions: DataFrame, preset: Preset) -> DataFrame:
    """Expand each question to one row per level of `preset`."""
    levels = explode(lit(list(preset.levels)))
    return questions.withColumns({"preset": lit(preset.name), "level": levels})


def build_first_attempts(questions: DataFrame, preset: Preset) -> DataFrame:
    """Build attempt 1 for each question at each level of `preset`."""
    return with_levels(questions, preset).withColumn("attempt", lit(1).cast("bigint"))


def with_slots(
    questions: DataFrame, preset_levels: Sequence[tuple[str, int]]
) -> DataFrame:
    """Expand each question to one row per (preset, level) pair, with the target number of `samples`."""
    slots = [
        struct(
            lit(name), lit(level), lit(PRESETS[name].samples if name in PRESETS else 1)
        )
        for name, level in preset_levels
    ]
    slot_array = array(*slots).cast(
        "array<struct<preset: string, level: int, samples: int>>"
    )
    return questions.select("*", inline(slot_array))


def with_prompts(df: DataFrame, prompts: Prompts, stage: str) -> DataFrame:
    """Add `stage`, `prompt`, `temperature` and `max_tokens` from each row's template.

    Rows whose preset and level have no template for the stage are dropped.
    """
    has_template, columns = _request_columns(prompts, stage)
    return df.filter(has_template).withColumns(columns)


@lru_cache(maxsize=8)
def _request_columns(prompts: Prompts, stage: str) -> tuple[Column, dict[str, Column]]:
    """Compile the templates to column expressions to avoid a join. Cached so that loops build them once."""
    placeholders = {
        name: col(name)
        for name in (["question", ANSWER] if stage == FEEDBACK else ["question"])
    }
    prompt, temperature, max_tokens = (
        lit(None).cast(dtype) for dtype in ("string", "double", "int")
    )
    has_template = lit(False)
    for (preset, level), template in prompts.of_stage(stage).items():
        is_match = (col("preset") == preset) & (col("level") == level)
        prompt = when(
            is_match, render_template(template.text, **placeholders)
        ).otherwise(prompt)
        temperature = when(is_match, template.temperature).otherwise(temperature)
        max_tokens = when(is_match, template.max_tokens).otherwise(max_tokens)
        has_template |= is_match
    columns = {"prompt": prompt, "temperature": temperature, "max_tokens": max_tokens}
    return has_template, {"stage": lit(stage), **columns}


def filter_successful_replies(replies: DataFrame, column: str) -> DataFrame:
    """Return the rows with a non-empty reply in `column`."""
    return replies.filter(col(column) != "")


@dataclass(frozen=True)
class Writer:
    """Generates answers and feedback with `model` for attempts that have a `question` column."""

    prompts: Prompts
    model: Model
    stored: DataFrame | None = None

    def prepared_for(self, *sort_columns: str) -> "Writer":
        """Return a writer optimized for repeated runs that each cover a range of `sort_columns`.

        A recorded model's outcomes are materialized once, sorted, so each run reads only its own range.
        """
        if self.model.recorded is None:
            return self
        return replace(
            self,
            stored=runtime.stage(sort_for_write(self.model.recorded, sort_columns)),
        )

    def ask(self, attempts: DataFrame, stage: str) -> DataFrame:
        """Return the attempts that get a reply at `stage`, with the reply in a column named after the stage."""
        replies = self.model.complete(with_prompts(attempts, self.prompts, stage))
        return filter_successful_replies(
            replies.select(*attempts.columns, col("text").alias(stage)), stage
        )

    def run(
        self, attempts: DataFrame, range_filter: Column | str = "true"
    ) -> DataFrame:
        """Run both stages and return the successful attempts. No feedback is requested for failed answers.

        Recorded outcomes are joined for both stages at once; all `attempts` must satisfy `range_filter`.
        """
        recorded = self.model.recorded if self.stored is None else self.stored
        if recorded is None:
            return self.ask(self.ask(attempts, ANSWER), FEEDBACK)
        return attempts.join(recorded.filter(range_filter), ATTEMPT_KEY)


def to_instruction_format(
    records: DataFrame, instruction: str = INSTRUCTION_TEXT
) -> DataFrame:
    """Replace `question`, `answer` and `feedback` with `instruction`, `input` and `output`."""
    return records.withColumns(
        {
            "instruction": lit(instruction),
            "input": render_template(
                INPUT_LAYOUT, question=col("question"), answer=col("answer")
            ),
            "output": col("feedback"),
        }
    ).drop("question", "answer", "feedback")
