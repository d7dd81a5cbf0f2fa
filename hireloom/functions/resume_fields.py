"""Parse typed résumé fields from a language model's free-form response."""

import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_extract, substr, when

COUNT_FIELDS = ("project_count", "certificate_count", "career_months")
RESUME_FIELDS = ("email", *COUNT_FIELDS)
RESUME_FIELDS_SCHEMA = "email string, " + ", ".join(
    f"{name} int" for name in COUNT_FIELDS
)

_MAX_COUNT = 2**31 - 1
_PARSED_TYPE = pa.struct(
    [
        ("parse_ok", pa.bool_()),
        ("email", pa.string()),
        *((n, pa.int32()) for n in COUNT_FIELDS),
    ]
)


def strip_echoed_prompt(
    response: Column, is_echoed: Column, prompt_length: Column
) -> Column:
    """Return the completion, stripping the leading prompt from `response` when `is_echoed` is true."""
    return when(is_echoed, substr(response, prompt_length + 1)).otherwise(response)


def parse_completion_fields(completion: Column | str) -> Column:
    """Parse the JSON object in `completion` into a struct of `parse_ok` and the four extracted fields.

    The object spans from the first `{` to the last `}`, so surrounding code fences and prose are
    ignored. Only that substring is sent to Python, whose JSON parser is used because Spark's JSON
    functions accept trailing text and do not distinguish `3` from `3.0` or `"3"` from `3`.
    """

    @arrow_udf(f"parse_ok boolean, {RESUME_FIELDS_SCHEMA}")
    def parse_json_batch(json_strings: pa.Array) -> pa.Array:
        return pa.array(
            [parse_json_fields(text) for text in json_strings.to_pylist()], _PARSED_TYPE
        )

    json_text = regexp_extract(completion, r"(?s)\A[^{]*+(\{.*\})", 1)
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on the result.
    return parse_json_batch.asNondeterministic()(json_text)


def parse_json_fields(text: str | None) -> dict:
    """Parse the fields of one JSON object, or return `{"parse_ok": False}` if `text` is not valid JSON."""
    try:
        parsed = json.loads(
            text or "", parse_int=Decimal, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return {"parse_ok": False}
    fields = {name: _count(parsed.get(name)) for name in COUNT_FIELDS}
    if isinstance(email := parsed.get("email"), str):
        # JSON allows lone surrogates, which cannot be encoded as UTF-8.
        fields["email"] = email.encode("utf-8", "replace").decode()
    return {**fields, "career_months": fields["career_months"] or 0, "parse_ok": True}


def _count(value: object) -> int | None:
    text = str(value) if isinstance(value, (str, Decimal)) else ""
    if text.isascii() and text.isdigit() and (number := Decimal(text)) <= _MAX_COUNT:
        return int(number)
    return None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
