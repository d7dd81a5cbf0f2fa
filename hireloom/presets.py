"""Presets for the three generated dataset types, with their prompt templates and request settings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import least, lit

from hireloom.sources.tables import collect_settings

ANSWER, FEEDBACK = "answer", "feedback"

# The header of the question column in an uploaded bank, and the size of a complete bank.
QUESTION_HEADER = "문제"
EXPECTED_QUESTIONS = 274

# Hosted model call settings: the pause between calls, the backoff after the first, second and third
# rate limit, and the harm rating at or above which each category is blocked.
PAUSE_S = 2
MAX_CALLS = 3
LINEAR_BACKOFF_S = (4, 6, 8)
EXPONENTIAL_BACKOFF_S = (2, 4, 8)
SAFETY_THRESHOLDS = {
    "harassment": "medium",
    "hate": "medium",
    "sexual": "medium",
    "dangerous": "medium",
}

# Mappings from column name to exported JSON key.
_INSTRUCTION_KEYS = {"instruction": "instruction", "input": "input", "output": "output"}
_FEEDBACK_KEYS = {"question": "질문", "answer": "사용자 답변", "feedback": "피드백"}
_GRADED_KEYS = {**_FEEDBACK_KEYS, "level": "답변 수준"}


@dataclass(frozen=True)
class Preset:
    """Configuration of a generation run: target records per question and export format."""

    name: str
    export_keys: Mapping[str, str]
    indent: int
    records_per_file: int
    levels: tuple[int, ...] = (0,)
    samples: int = 1
    cap: int | None = None
    backoff_s: tuple[int, ...] = EXPONENTIAL_BACKOFF_S

    def target(self, num_questions: Column) -> Column:
        """Return the target record count for `num_questions` questions, limited to `cap` if set."""
        return least(num_questions * len(self.levels) * self.samples, lit(self.cap))

    def at_levels(self, levels: Sequence[int]) -> "Preset":
        """Return a copy restricted to `levels`; raise ValueError unless they are a non-empty subset."""
        if not levels or not set(levels) <= set(self.levels):
            raise ValueError(
                f"{self.name} has the levels {self.levels}, not {tuple(sorted(set(levels)))}"
            )
        return replace(self, levels=tuple(sorted(set(levels))))


INSTRUCTION = Preset(
    "instruction",
    _INSTRUCTION_KEYS,
    indent=2,
    records_per_file=5000,
    samples=5,
    backoff_s=LINEAR_BACKOFF_S,
)
CAPPED = Preset("capped", _FEEDBACK_KEYS, indent=4, records_per_file=5000, cap=1000)
GRADED = Preset(
    "graded", _GRADED_KEYS, indent=4, records_per_file=200, levels=(1, 2, 3, 4)
)
PRESETS = {preset.name: preset for preset in (INSTRUCTION, CAPPED, GRADED)}

GRADED_TARGET = EXPECTED_QUESTIONS * len(GRADED.levels)


def get_backoff_schedule(preset_name: str) -> tuple[int, ...]:
    """Return the backoff in seconds after each successive rate limit on a request."""
    return (
        PRESETS[preset_name].backoff_s
        if preset_name in PRESETS
        else EXPONENTIAL_BACKOFF_S
    )


@dataclass(frozen=True)
class Template:
    """A prompt template with `{placeholders}`, and its generation settings."""

    text: str
    temperature: float
    max_tokens: int


class Prompts:
    """Prompt templates keyed by preset, level and stage."""

    def __init__(self, templates: Mapping[tuple[str, int, str], Template]):
        self._templates = dict(templates)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Prompts":
        """Load the `prompt_templates` table, keeping the highest `template_id` for duplicate keys."""
        rows = sorted(collect_settings(table), key=lambda row: row.template_id)
        return cls(
            {
                (row.preset, row.level, row.stage): Template(
                    row.template, row.temperature, row.max_tokens
                )
                for row in rows
            }
        )

    def get(self, preset: str, level: int, stage: str) -> Template:
        """Return the template for a preset, level and stage; raise ValueError if it is missing."""
        if (preset, level, stage) not in self._templates:
            raise ValueError(
                f"no {stage} template for preset {preset} at level {level}"
            )
        return self._templates[preset, level, stage]

    def of_stage(self, stage: str) -> dict[tuple[str, int], Template]:
        """Return the templates for `stage`, keyed by preset and level."""
        return {
            key[:2]: template
            for key, template in self._templates.items()
            if key[2] == stage
        }

    def check_levels(self) -> None:
        """Raise ValueError if a graded template has an unknown level."""
        if graded_levels := [
            level for preset, level, _ in self._templates if preset == GRADED.name
        ]:
            GRADED.at_levels(graded_levels)

    def of_preset(self, preset: Preset) -> "Prompts":
        """Return the templates `preset` requires; raise ValueError for a missing one or an unknown level."""
        if preset.name == GRADED.name:
            self.check_levels()
        required_keys = [
            (preset.name, level, stage)
            for level in preset.levels
            for stage in (ANSWER, FEEDBACK)
        ]
        return Prompts({key: self.get(*key) for key in required_keys})

    def resume(self) -> Template:
        """Return the template for resume field extraction."""
        return self.get("resume", 0, "extract")
