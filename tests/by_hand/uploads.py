"""Standard-library reference implementations of the question bank CSV and resume reply pipelines."""

import csv
import io
import json
import re

from tests.by_hand import events, expected, group_rows, only

COUNT_FIELDS = ("project_count", "certificate_count", "career_months")
NULL_FIELDS = dict.fromkeys(("email", *COUNT_FIELDS))


def parse_question_bank(content: bytes | None) -> tuple[str, list | None]:
    try:
        text = (content or b"").decode("utf-8-sig")
    except UnicodeDecodeError:
        return "not_utf8", None
    csv.field_size_limit(10**8)
    # Append a sentinel row to detect an unterminated quote, which would absorb it into the quoted field.
    *records, sentinel = filter(
        None, csv.reader(io.StringIO(text + "\nend", newline=""))
    )
    if sentinel != ["end"] or any(len(record) > len(records[0]) for record in records):
        return "malformed", None
    if not records or "문제" not in records[0]:
        return "no_column" if records else "empty", None
    column_index = records[0].index("문제")
    return "ok", [
        "".join(record[column_index : column_index + 1]) or None
        for record in records[1:]
    ]


@expected
def question_file_validation(tables):
    for file in tables["question_files"]:
        status, questions = parse_question_bank(file["content"])
        counts = dict.fromkeys(("questions", "blank_questions", "as_expected"))
        if status == "ok":
            blank_count = sum(not (question or "").strip() for question in questions)
            counts = dict(
                questions=len(questions),
                blank_questions=blank_count,
                as_expected=len(questions) == 274,
            )
        yield dict(counts, file_id=file["file_id"], status=status)


@expected
def question_csv_ingest(tables):
    for file in tables["question_files"]:
        for row_no, question in enumerate(
            parse_question_bank(file["content"])[1] or [], 1
        ):
            yield dict(file_id=file["file_id"], row_no=row_no, question=question)


@expected
def question_bank_upsert(tables):
    banks = {}
    for file in events(tables["question_files"], "uploaded_at", "file_id"):
        status, questions = parse_question_bank(file["content"])
        if status == "ok":
            existing = {None, *(row["question"] for row in banks.get(file["path"], []))}
            banks[file["path"]] = [
                dict(
                    only(file, "path", "file_id"),
                    row_no=row_no,
                    question=question,
                    is_new=question not in existing,
                )
                for row_no, question in enumerate(questions, 1)
            ]
    return (row for rows in banks.values() for row in rows)


def parse_reply(completion: str | None) -> dict | None:
    if not (json_match := re.search(r"\{.*\}", completion or "", re.S)):
        return None
    try:
        payload = json.loads(json_match[0], parse_int=str.encode, parse_constant=int)
    except ValueError:
        return None
    fields = dict(NULL_FIELDS, career_months=0)
    if isinstance(payload.get("email"), str):
        fields["email"] = payload["email"]
    for name in COUNT_FIELDS:
        raw_value = (
            payload[name].encode()
            if isinstance(payload.get(name), str)
            else payload.get(name)
        )
        if (
            isinstance(raw_value, bytes)
            and raw_value.isdigit()
            and int(raw_value) < 2**31
        ):
            fields[name] = int(raw_value)
    return fields


def resumes(tables):
    [template] = (
        row["template"]
        for row in tables["prompt_templates"]
        if row["preset"] == "resume"
    )
    replies_by_doc = group_rows(
        events(tables["resume_replies"], "replied_at", "reply_id"), "doc_id"
    )
    for file in events(tables["resume_files"], "uploaded_at", "doc_id"):
        try:
            text = (file["content"] or b"").decode().replace("\f", "\n")
        except UnicodeDecodeError:
            continue
        if text and file["path"].endswith(".pdf"):
            replies = []
            for row in replies_by_doc[file["doc_id"]]:
                completion = row["reply"] and row["reply"].removeprefix(
                    template.replace("{text}", text)
                )
                fields = parse_reply(completion)
                replies.append(
                    dict(reply_id=row["reply_id"], raw_reply=completion, fields=fields)
                )
            latest_reply = (
                replies[-1]
                if replies
                else dict(reply_id=None, raw_reply=None, fields=None)
            )
            yield dict(
                file | latest_reply,
                text=text,
                replies=replies,
                parse_ok=bool(latest_reply["fields"]),
            )


@expected
def resume_table(tables):
    for resume in resumes(tables):
        yield only(resume, "doc_id", "path", "raw_reply", "parse_ok") | (
            resume["fields"] or NULL_FIELDS
        )


@expected
def resume_fields(tables):
    return (
        only(row, "doc_id", "parse_ok", *NULL_FIELDS) for row in resume_table(tables)
    )


@expected
def stream_resume_table(tables):
    for resume in resumes(tables):
        status = (
            "parsed"
            if resume["fields"]
            else "unparsed" if resume["replies"] else "waiting"
        )
        yield dict(
            resume["fields"] or NULL_FIELDS,
            **only(resume, "doc_id", "reply_id"),
            status=status,
        )


@expected
def resume_reply_audit(tables):
    for resume in resumes(tables):
        parsed = [reply["fields"] for reply in resume["replies"] if reply["fields"]]
        yield dict(
            doc_id=resume["doc_id"],
            replies=len(resume["replies"]),
            parsed=len(parsed),
            versions=len(group_rows(parsed, *NULL_FIELDS)),
            unfounded_emails=sum(
                (fields["email"] or "") not in resume["text"] for fields in parsed
            ),
        )


def extract_stated_counts(text: str) -> list[int | None]:
    sections, section_lines = {}, []
    for line in map(str.strip, text.split("\n")):
        if line.startswith("[") and line.endswith("]"):
            section_lines = sections.setdefault(line, [])
        else:
            section_lines.append(line)
    if not sections.keys() & {"[프로젝트]", "[자격증]", "[경력]"}:
        return [None] * 3
    months = set()
    for line in sections.get("[경력]", []):
        if period := re.match(r"(\d{4})\.(\d\d) ~ (\d{4})\.(\d\d)", line, re.ASCII):
            from_year, from_month, to_year, to_month = map(int, period.groups())
            if 1 <= from_month <= 12 and 1 <= to_month <= 12:
                months.update(
                    range(12 * from_year + from_month, 12 * to_year + to_month + 1)
                )
    bullet_counts = (
        sum(line.startswith("•") for line in sections.get(name, []))
        for name in ("[프로젝트]", "[자격증]")
    )
    return [*bullet_counts, len(months)]


@expected
def resume_fact_check(tables):
    for resume in resumes(tables):
        text_counts = extract_stated_counts(resume["text"])
        reply_counts = only(resume["fields"] or NULL_FIELDS, *COUNT_FIELDS)
        comparison = (
            "agrees" if text_counts == list(reply_counts.values()) else "differs"
        )
        verdict = (
            "no_sections"
            if None in text_counts
            else comparison if resume["fields"] else "no_reply"
        )
        text_columns = dict(
            zip(["text_projects", "text_certificates", "text_months"], text_counts)
        )
        yield dict(
            text_columns | reply_counts, doc_id=resume["doc_id"], verdict=verdict
        )


@expected
def resume_field_summary(tables):
    rows = (
        dict(r, years=r["career_months"] // 12 if r["parse_ok"] else -1)
        for r in resume_table(tables)
    )
    for years, group in group_rows(rows, "years").items():
        projects, certificates = (
            [r[name] for r in group if r[name] is not None] for name in COUNT_FIELDS[:2]
        )
        yield dict(
            career_years=years,
            resumes=len(group),
            with_email=sum(bool((row["email"] or "").strip()) for row in group),
            mean_projects=sum(projects) / len(projects) if projects else None,
            mean_certificates=(
                sum(certificates) / len(certificates) if certificates else None
            ),
        )


@expected
def applicant_upsert(tables):
    valid_resumes = (
        r for r in resumes(tables) if r["fields"] and r["applicant_id"] is not None
    )
    for applicant_resumes in group_rows(valid_resumes, "applicant_id").values():
        yield dict(
            applicant_resumes[-1]["fields"], resumes=len(applicant_resumes)
        ) | only(applicant_resumes[-1], "applicant_id", "doc_id", "uploaded_at")
