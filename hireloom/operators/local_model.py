"""Document model backends: replay of logged replies, or local inference on the executors."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnull, lit, octet_length

from hireloom.operators.ranking import latest_per_group
from hireloom.runtime import (
    checkpoint,
    observe_row_count,
    ship_package,
    get_shuffle_partitions,
)

MAX_NEW_TOKENS = 512
BATCH_TOKENS = 32_768
REPLY_ORDER = ["replied_at", "reply_id"]

Generate = Callable[..., Sequence[str | None]]
"""Called as `generate(prompts, max_new_tokens=..., do_sample=False)`; returns one reply per prompt.

An optional `count_tokens(prompts)` method supplies prompt lengths. Without it, each byte counts as a token.
"""

_OUTCOME_TYPE = pa.struct({"reply": pa.string(), "error": pa.string()})
_loaded: dict[str, Generate] = {}


class DocumentModel(Protocol):
    """Interface for models that reply to one prompt per document."""

    def reply(self, prompts: DataFrame, max_new_tokens: int) -> DataFrame:
        """Return `prompts` with the raw `reply` to each `prompt`, if any, and an `error` where the model failed."""


@dataclass(frozen=True)
class ReplayedDocumentModel:
    """Replays the latest logged reply for each document."""

    replies: DataFrame

    def reply(
        self, prompts: DataFrame, max_new_tokens: int = MAX_NEW_TOKENS
    ) -> DataFrame:
        """Join `prompts` to their logged replies, which were already token-limited at generation time."""
        latest_replies = latest_per_group(self.replies, ["doc_id"], REPLY_ORDER).select(
            "doc_id", "reply"
        )
        return prompts.join(latest_replies, "doc_id", "left").withColumn(
            "error", lit(None).cast("string")
        )


@dataclass(frozen=True)
class InProcessModel:
    """Runs greedy decoding with a model that `load` initializes once per Python worker.

    Models pad each batch to its longest prompt, so prompts are batched by length. A batch holds at
    most `batch_size` prompts and at most `batch_tokens` tokens, including padding and new tokens. A
    prompt that exceeds the token limit gets its own batch and is not truncated.

    `tasks` is the number of inference partitions; it defaults to the shuffle partition count.
    """

    load: Callable[[], Generate]
    batch_size: int = 8
    tasks: int | None = None
    batch_tokens: int = BATCH_TOKENS
    _name: str = field(default_factory=lambda: uuid.uuid4().hex, init=False)

    def reply(
        self, prompts: DataFrame, max_new_tokens: int = MAX_NEW_TOKENS
    ) -> DataFrame:
        """Return `prompts` with their replies, generated eagerly and checkpointed to avoid recomputation.

        If every prompt fails, the model itself is considered broken and the job fails.
        """
        spark = prompts.sparkSession
        ship_package(spark)

        @arrow_udf("reply string, error string")
        def generate_replies(texts: pa.Array) -> pa.Array:
            model, texts, outcome_by_index = self._model(), texts.to_pylist(), {}
            lengths = getattr(model, "count_tokens", _count_bytes)(texts)
            for batch in self._batches([length + max_new_tokens for length in lengths]):
                outcome_by_index.update(
                    zip(
                        batch,
                        _generate_batch(
                            model, [texts[i] for i in batch], max_new_tokens
                        ),
                    )
                )
            return pa.array(
                [outcome_by_index[i] for i in range(len(texts))], _OUTCOME_TYPE
            )

        partitioned_df = prompts.repartition(
            self.tasks or get_shuffle_partitions(spark), "doc_id"
        )
        partitioned_df = partitioned_df.sortWithinPartitions(octet_length("prompt"))
        outcomes = partitioned_df.withColumn(
            "_outcome", generate_replies.asNondeterministic()("prompt")
        )
        outcomes, get_success_count = observe_row_count(
            outcomes.select(*prompts.columns, "_outcome.*"), isnull("error")
        )
        outcomes = checkpoint(outcomes)
        if not get_success_count() and (failure := outcomes.select("error").first()):
            raise RuntimeError(f"no document got a reply: {failure.error}")
        return outcomes

    def _batches(self, lengths: Sequence[int]) -> Iterator[list[int]]:
        """Yield batches of prompt indices by ascending length, so the last one added sets the padded length."""
        batch: list[int] = []
        for index in sorted(range(len(lengths)), key=lengths.__getitem__):
            if batch and len(batch) >= min(
                self.batch_size, self.batch_tokens // max(lengths[index], 1)
            ):
                yield batch
                batch = []
            batch.append(index)
        if batch:
            yield batch

    def _model(self) -> Generate:
        if self._name not in _loaded:
            _loaded.clear()
            _loaded[self._name] = self.load()
        return _loaded[self._name]


def _count_bytes(prompts: Sequence[str]) -> list[int]:
    return [len(prompt.encode()) for prompt in prompts]


def _generate_batch(
    model: Generate, prompts: Sequence[str], max_new_tokens: int
) -> list[dict]:
    """Return one outcome per prompt. A failed batch is bisected and retried to isolate the failing prompts."""
    try:
        replies = list(
            model(list(prompts), max_new_tokens=max_new_tokens, do_sample=False)
        )
    except Exception as error:
        if len(prompts) > 1:
            halves = prompts[: len(prompts) // 2], prompts[len(prompts) // 2 :]
            return [
                outcome
                for half in halves
                for outcome in _generate_batch(model, half, max_new_tokens)
            ]
        return [{"error": f"the model raised {type(error).__name__}"}]
    if len(replies) != len(prompts):
        raise ValueError(
            f"the model gave {len(replies)} replies to {len(prompts)} prompts"
        )
    return [{"reply": reply and reply.encode("utf-8", "replace")} for reply in replies]
