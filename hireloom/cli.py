"""Command-line interface: each command runs one job that reads tables or files and writes to an output folder."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators.extraction import Field, load_fields
from hireloom.operators.hosted_model import HostedModel
from hireloom.operators.listings import RESULT_PAGE, ListingLayout, facet_filter
from hireloom.operators.local_model import (
    BATCH_TOKENS,
    DocumentModel,
    InProcessModel,
    ReplayedDocumentModel,
)
from hireloom.operators.models import Model, ReplayedModel, CachedModel
from hireloom.operators.quotas import MAX_ROUNDS
from hireloom.operators.sites import HOST_PAUSE_S, LiveSite, ReplayedSite
from hireloom.plans import (
    bank_runs,
    banks,
    datasets,
    detail_crawl,
    directory,
    documents,
    estimators,
    link_upkeep,
    live_crawl,
    profiles,
    resumes,
)
from hireloom.presets import CAPPED, GRADED, INSTRUCTION, PAUSE_S, Prompts
from hireloom.queries.catalog import QUERIES
from hireloom.runtime import build_session, store
from hireloom.sources import filesystem
from hireloom.sources.csv_files import write_csv
from hireloom.sources.document_folders import read_document_folder
from hireloom.sources.tables import read_table, stream_table
from hireloom.streaming import companies as company_streams
from hireloom.streaming import documents as document_streams
from hireloom.streaming import generation as generation_streams

log = logging.getLogger(__name__)

_PLUGIN_ARG_KWARGS = {"type": resolve_name, "metavar": "MODULE:NAME"}
_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "table": {"choices": ["banks", "graded", "directory", "profiles", "applicants"]},
    "stream": {
        "choices": [
            "records",
            "pairs",
            "health",
            "lists",
            "profiles",
            "resumes",
            "scans",
        ]
    },
    "subject": {"choices": ["levels", "categories", "salaries"]},
    "requests": {
        "help": "Parquet table with the request key, prompt, temperature and max_tokens"
    },
    "starts": {"help": "Parquet table with the search_id and first url of each search"},
    "--bank": {
        "help": "CSV file or folder of questions, in place of the questions table"
    },
    "--links": {
        "help": "CSV file or folder of names and links, in place of the company_links table"
    },
    "--folder": {
        "help": "folder tree of documents, in place of the resume_files table"
    },
    "--pattern": {"default": "*.pdf", "help": "the file names to take from --folder"},
    "--client": {
        **_PLUGIN_ARG_KWARGS,
        "help": "makes a client of the hosted model; default: replay model_calls",
    },
    "--feedback-client": {
        **_PLUGIN_ARG_KWARGS,
        "help": "makes a client of another model, which writes the feedback",
    },
    "--fetcher": {
        **_PLUGIN_ARG_KWARGS,
        "help": "makes a page fetcher; default: replay company_pages",
    },
    "--model": {
        **_PLUGIN_ARG_KWARGS,
        "help": "loads the local model; default: replay resume_replies",
    },
    "--batch-tokens": {
        "type": int,
        "default": BATCH_TOKENS,
        "help": "the padded size of the local model's batches",
    },
    "--login-form": {
        "default": detail_crawl.LOGIN_FORM_SELECTOR,
        "help": "a selector that only the login page matches",
    },
    "--decoder": {
        **_PLUGIN_ARG_KWARGS,
        "help": "turns a file into page texts; default: UTF-8 with form feeds",
    },
    "--calls-per-minute": {
        "type": float,
        "default": 60 / PAUSE_S,
        "help": "limit for the whole cluster",
    },
    "--samples": {
        "type": int,
        "default": INSTRUCTION.samples,
        "help": "records per question",
    },
    "--max-rounds": {
        "type": int,
        "default": MAX_ROUNDS,
        "help": "how often a live model is asked for what is missing",
    },
    "--target": {"type": int, "help": "stop at this many records"},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "carry on the live run that began at this time",
    },
    "--max-age-days": {
        "type": float,
        "default": link_upkeep.MAX_AGE_DAYS,
        "help": "when a page is stale",
    },
    "--selectors": {
        "nargs": 3,
        "metavar": ("CARD", "LINK", "NEXT"),
        "help": "the layout of a result page",
    },
    "--cap": {"type": int, "default": CAPPED.cap, "help": "records in all"},
    "--levels": {
        "type": int,
        "nargs": "+",
        "default": GRADED.levels,
        "help": "quality levels, 1 to 4",
    },
    "--up-to-question": {"type": int, "help": "stop after this question_id"},
    "--facet": {
        "nargs": "+",
        "action": "append",
        "default": [],
        "metavar": ("COLUMN", "VALUE"),
    },
    "--from-lists": {
        "action": "store_true",
        "help": "start from the lists of an earlier run",
    },
    "--max-chars": {"type": int, "help": "the greatest length of a piece"},
    "--layout": {
        "action": "store_true",
        "help": "follow headings, paragraphs, lists and tables",
    },
    "--every": {
        "help": "keep running, with a micro-batch this often, such as '5 minutes'"
    },
}


class RunContext:
    """Holds a command's parsed options and resolves them to inputs and plugins."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.output = options.output
        self.started_at = getattr(options, "since", None) or datetime.now(UTC)
        self.fetch_log = f"{self.output}/company_pages.parquet"
        self.quarantine = f"{self.output}/skipped"

    def table(self, name: str, reader: Callable = read_table) -> DataFrame:
        """Read an input table."""
        if not self.options.tables:
            raise ValueError(f"--tables must name the folder that holds {name}.parquet")
        return reader(self.spark, self.options.tables, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return self.table(name, stream_table)

    def questions(self) -> DataFrame:
        """Read questions from the `--bank` CSV if given, otherwise from the input table."""
        bank_path = self.options.bank
        return (
            banks.read_bank(self.spark, bank_path, quarantine=self.quarantine)
            if bank_path
            else self.table("questions")
        )

    def links(self) -> DataFrame:
        """Read company links from the `--links` CSV if given, otherwise from the input table."""
        if self.options.links:
            return directory.read_link_list(
                self.spark, self.options.links, self.quarantine
            )
        return self.table("company_links").select("link_id", "url", "name")

    def files(self, pattern: str = "*.pdf") -> DataFrame:
        """Read documents from `--folder` if given, otherwise from the input table."""
        if self.options.folder:
            return read_document_folder(
                self.spark, self.options.folder, pattern, self.quarantine
            )
        return self.table("resume_files")

    def prompts(self) -> Prompts:
        """Load the prompt templates."""
        return Prompts.from_table(self.table("prompt_templates"))

    def fields(self) -> list[Field]:
        """Load the profile field selectors."""
        return load_fields(self.table("profile_fields"))

    def model(self) -> Model:
        """Return the hosted model, which logs to the output folder, or replay the call log if no client is set."""
        if not self.options.client:
            return ReplayedModel(self.table("model_calls"))
        return HostedModel.within_rate(
            self.options.client,
            self.options.calls_per_minute,
            log_folder=f"{self.output}/model_calls.parquet",
            connect_for_feedback=self.options.feedback_client,
        )

    def document_model(self) -> DocumentModel:
        """Return the local model, or replay its logged responses if no model is set."""
        loader = self.options.model
        budget = self.options.batch_tokens
        return (
            InProcessModel(loader, batch_tokens=budget)
            if loader
            else ReplayedDocumentModel(self.table("resume_replies"))
        )

    def site(self, delay_s: float = HOST_PAUSE_S) -> LiveSite | ReplayedSite:
        """Return the live site, which logs to the output folder, or replay the fetch log if no fetcher is set."""
        if not self.options.fetcher:
            return ReplayedSite(self.table("company_pages"))
        return LiveSite(
            self.options.fetcher, self.fetch_log, delay_s, since=self.started_at
        )

    def layout(self) -> ListingLayout:
        """Return the selectors for search result pages."""
        return (
            ListingLayout(*self.options.selectors)
            if self.options.selectors
            else RESULT_PAGE
        )


_COMMANDS: dict[str, tuple[Callable[[RunContext], None], Sequence[str]]] = {}


def _register_command(name: str, *option_names: str) -> Callable:
    def register(handler: Callable[[RunContext], None]) -> Callable[[RunContext], None]:
        _COMMANDS[name] = (handler, option_names)
        return handler

    return register


_MODEL_OPTIONS = ("--client", "--feedback-client", "--calls-per-minute")
_SITE_OPTIONS = ("--fetcher", "--since")


@_register_command("query", "name")
def _run_query(run: RunContext) -> None:
    """Write the result of a named query as Parquet."""
    store(
        QUERIES[run.options.name](run.spark, run.options.tables),
        f"{run.output}/{run.options.name}",
    )


@_register_command("ingest")
def _run_ingest(run: RunContext) -> None:
    """Ingest and number the questions in uploaded CSV question banks, quarantining invalid files."""
    banks.ingest_uploads(run.table("question_files"), run.output)


@_register_command(
    "instruction", "--bank", "--samples", "--max-rounds", *_MODEL_OPTIONS
)
def _run_instruction_export(run: RunContext) -> None:
    """Export instruction-tuning records, several per question."""
    sampling_args = (run.options.samples, run.options.max_rounds)
    datasets.instruction_dataset(
        run.questions(), run.prompts(), run.model(), run.output, *sampling_args
    )


@_register_command("capped", "--bank", "--cap", *_MODEL_OPTIONS)
def _run_capped_export(run: RunContext) -> None:
    """Export one answer and feedback per question, up to a cap."""
    datasets.export_capped_dataset(
        run.questions(), run.prompts(), run.model(), run.output, run.options.cap
    )


@_register_command("graded", "--bank", "--levels", "--target", *_MODEL_OPTIONS)
def _run_graded_export(run: RunContext) -> None:
    """Export an answer and feedback per question and quality level, in numbered batches."""
    export_kwargs = {"levels": run.options.levels, "target": run.options.target}
    datasets.graded_dataset(
        run.questions(), run.prompts(), run.model(), run.output, **export_kwargs
    )


@_register_command("banks", "--target", *_MODEL_OPTIONS)
def _banks(run: RunContext) -> None:
    """Export the graded records of each question bank to a separate folder."""
    model = run.model()
    bank_runs.export_banks(
        run.table("questions"),
        run.prompts(),
        model,
        model,
        run.output,
        run.options.target,
    )


@_register_command("continue-graded", "--bank", "--up-to-question", *_MODEL_OPTIONS)
def _resume_graded_export(run: RunContext) -> None:
    """Resume a graded export, reusing its cached responses and completed files."""
    last_question_id = run.options.up_to_question
    datasets.resume_graded_export(
        run.questions(), run.prompts(), run.model(), run.output, last_question_id
    )


@_register_command("republish")
def _republish_graded_export(run: RunContext) -> None:
    """Overwrite an entire graded export, backfilling missing records from the logged reruns."""
    records_df = datasets.get_backfill_records(
        run.table("questions"), run.table("model_calls")
    )
    datasets.export_records(records_df, GRADED, f"{run.output}/records")


@_register_command("complete", "requests", *_MODEL_OPTIONS)
def _run_completions(run: RunContext) -> None:
    """Write one response per request in a table, retrying on rate limits, and record the failed requests."""
    requests_df = run.spark.read.parquet(run.options.requests)
    responses_df = CachedModel(run.model(), f"{run.output}/replies").complete(
        requests_df
    )
    store(responses_df.filter("status NOT IN ('ok', 'empty')"), f"{run.output}/failed")


@_register_command("select", "--facet")
def _select_companies(run: RunContext) -> None:
    """Export the listed companies that match the facet filters as CSV."""
    filtered_df = facet_filter(
        run.table("company_links"),
        {name: values for name, *values in run.options.facet},
    )
    write_csv(filtered_df, f"{run.output}/links", directory.LIST_HEADERS, ["link_id"])


@_register_command("search", "starts", "--selectors", *_SITE_OPTIONS)
def _search_companies(run: RunContext) -> None:
    """Paginate through the results of each search and export the companies found."""
    start_urls_df = run.spark.read.parquet(run.options.starts)
    live_crawl.crawl_searches(
        start_urls_df, run.site(live_crawl.PAGE_DELAY_S), run.output, run.layout()
    )


@_register_command("directory", "--selectors")
def _export_directory(run: RunContext) -> None:
    """Export company names and links from stored result pages as CSV."""
    directory.export_company_directory(
        run.table("listing_pages"), run.output, run.layout()
    )


@_register_command("lists")
def _export_link_lists(run: RunContext) -> None:
    """Export each link list as CSV to a separate folder."""
    directory.write_lists(run.table("company_links"), run.output)


@_register_command("fetch", "--links", *_SITE_OPTIONS)
def _fetch_company_pages(run: RunContext) -> None:
    """Fetch and store the page of every listed company."""
    link_upkeep.fetch_pages(run.links(), run.site(), run.output)


@_register_command("crawl", "--links", "--login-form", *_SITE_OPTIONS)
def _run_crawl(run: RunContext) -> None:
    """Crawl every listed company in an authenticated session, following redirects, and export the profiles."""
    detail_crawl.run_authenticated_crawl(
        run.links(), run.site(), run.fields(), run.output, run.options.login_form
    )


@_register_command("recrawl", "--links", "--max-age-days", *_SITE_OPTIONS)
def _run_recrawl(run: RunContext) -> None:
    """Recrawl missing, failed, blank and stale pages into the output fetch log, and refresh the profiles."""
    if not filesystem.exists(run.spark, run.fetch_log):
        store(run.table("company_pages"), run.fetch_log)
    inputs = (
        run.links(),
        read_table(run.spark, run.output, "company_pages"),
        run.site(),
        run.fields(),
    )
    link_upkeep.recrawl(*inputs, run.output, run.started_at, run.options.max_age_days)


@_register_command("profiles", "--links")
def _export_company_profiles(run: RunContext) -> None:
    """Export the profile of every listed company as CSV."""
    profiles.export_company_profiles(
        run.links(), run.table("company_pages"), run.fields(), run.output
    )


@_register_command("crawl-to-profiles", "--from-lists")
def _run_crawl_to_profiles(run: RunContext) -> None:
    """Export the link lists from the latest crawl of each search, then their company profiles."""
    fetches_df = run.table("company_pages")
    fields = run.fields()
    if run.options.from_lists:
        profiles.export_search_list_profiles(
            f"{run.output}/links", fetches_df, fields, run.output
        )
    else:
        crawls_df = run.table("crawls")
        pages_df = run.table("listing_pages")
        profiles.crawl_to_profiles(crawls_df, pages_df, fetches_df, fields, run.output)


@_register_command("history")
def _build_field_history(run: RunContext) -> None:
    """Write the change history of each company field, with the validity period of each value."""
    profiles.build_change_history(run.table("company_pages"), run.fields(), run.output)


@_register_command("learn", "subject")
def _run_training(run: RunContext) -> None:
    """Train a model and write its predictions and holdout evaluation results."""
    match run.options.subject:
        case "levels":
            estimators.predict_answer_levels(run.table("model_calls"), run.output)
        case "categories":
            estimators.predict_company_categories(
                run.table("company_pages"), run.fields(), run.output
            )
        case "salaries":
            estimators.predict_average_salaries(
                run.table("company_pages"), run.fields(), run.output
            )


@_register_command("scan", "--folder", "--pattern", "--decoder")
def _scan(run: RunContext) -> None:
    """Write the size, content hash and read status of each document in a directory tree."""
    store(
        documents.inventory(run.files(run.options.pattern), run.options.decoder),
        f"{run.output}/inventory",
    )


@_register_command("chunks", "--folder", "--decoder", "--max-chars", "--layout")
def _run_chunking(run: RunContext) -> None:
    """Split documents into ordered text chunks and write them to a table."""
    job = documents.layout_table if run.options.layout else documents.chunk_table
    chunk_kwargs = (
        {} if run.options.max_chars is None else {"max_chars": run.options.max_chars}
    )
    job(run.files(), run.output, decoder=run.options.decoder, **chunk_kwargs)


@_register_command("resumes", "--folder", "--decoder", "--model", "--batch-tokens")
def _run_resume_extraction(run: RunContext) -> None:
    """Extract the email address, projects, certificates and career length from each résumé."""
    template = run.prompts().resume()
    resumes.build_resume_table(
        run.files(), template, run.document_model(), run.output, run.options.decoder
    )


@_register_command("merge", "table", "--decoder", "--model", "--batch-tokens")
def _run_merge(run: RunContext) -> None:
    """Merge the input tables as a single batch into the target table in the output folder."""
    spark, output_dir = run.spark, run.output
    match run.options.table:
        case "banks":
            banks.QuestionBanks(spark, output_dir).merge(run.table("question_files"))
        case "graded":
            table = datasets.open_graded_table(spark, output_dir)
            datasets.backfill(table, run.table("questions"), run.table("model_calls"))
        case "directory":
            directory.StoredDirectory(spark, output_dir).merge(
                run.table("listing_pages")
            )
        case "profiles":
            profiles.StoredProfiles(spark, output_dir, run.fields()).merge(
                run.table("company_pages")
            )
        case "applicants":
            extraction_args = (
                run.prompts().resume(),
                run.document_model(),
                run.options.decoder,
            )
            resumes.StoredApplicants(spark, output_dir).merge(
                run.table("resume_files"), *extraction_args
            )


@_register_command("stream", "stream", "--every", "--decoder", *_MODEL_OPTIONS)
def _run_stream(run: RunContext) -> None:
    """Incrementally update a target table as new files arrive in the input tables."""
    sink_kwargs = {"output": run.output, "every": run.options.every}
    match run.options.stream:
        case "records":
            inputs = (run.stream("questions"), run.prompts(), run.model())
            job = generation_streams.start_graded_records_stream(*inputs, **sink_kwargs)
        case "pairs":
            job = generation_streams.start_record_pairs_stream(
                run.stream("model_calls"), **sink_kwargs
            )
        case "health":
            job = generation_streams.start_call_health_stream(
                run.stream("model_calls"), **sink_kwargs
            )
        case "lists":
            job = company_streams.start_company_directory_stream(
                run.stream("listing_pages"), **sink_kwargs
            )
        case "profiles":
            job = company_streams.start_latest_profiles_stream(
                run.stream("company_pages"), run.fields(), **sink_kwargs
            )
        case "resumes":
            inputs = (
                run.stream("resume_files"),
                run.stream("resume_replies"),
                run.prompts().resume(),
            )
            job = document_streams.start_resume_fields_stream(
                *inputs, decoder=run.options.decoder, **sink_kwargs
            )
        case "scans":
            job = document_streams.start_document_assembly_stream(
                run.stream("scanned_pages"), **sink_kwargs
            )
    job.finish()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    parser = argparse.ArgumentParser(prog="hireloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--tables", required=name == "query", help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder that the job writes into"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(action=handler)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(
        RunContext(SparkSession.getActiveSession() or build_session(), options)
    )
    log.info("%s is done; see %s", options.command, options.output)
