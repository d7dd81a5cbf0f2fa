"""Extract fields from stored HTML pages using CSS selectors."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, concat, get
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hireloom.functions.markup import Element, Page
from hireloom.functions.selectors import compile_selector
from hireloom.functions.text import join_nonblank, nonblank_items, null_to_empty
from hireloom.functions.urls import resolve_url
from hireloom.runtime import ship_package
from hireloom.sources.tables import collect_settings

_LINK_ATTRIBUTES = ("href", "src")
# Keep batches small: as Python objects, a page's extracted values can use more memory than its HTML.
_PAGES_PER_BATCH = 128


@dataclass(frozen=True)
class Field:
    """A value to extract from a page: the text or an attribute of the element matching `selector`.

    A `multi` field uses all matches instead of only the first. If `within` is set, matches are
    grouped by the container elements matching that selector, such as the cards in a list.
    `header` is the column name used in exports. Unsupported selector syntax raises on construction.
    """

    name: str
    selector: str
    attr: str = "text"
    multi: bool = False
    within: str | None = None
    header: str | None = None

    def __post_init__(self):
        for css in self.selectors:
            compile_selector(css)

    @property
    def selectors(self) -> list[str]:
        """The CSS selectors needed to extract this field."""
        return [self.selector] if self.within is None else [self.selector, self.within]

    def items(self) -> Column:
        """Return the non-empty values in document order from the output of `match_fields`."""
        return nonblank_items(self.name)

    def value(self) -> Column:
        """Return the value after `match_fields`: empty if no match, null if the match lacks the attribute."""
        if self.multi:
            return join_nonblank(self.name)
        return get(array_append(self.name, ""), 0)


def load_fields(config_table: DataFrame) -> list[Field]:
    """Load field definitions from a `profile_fields` table, in export order."""
    return [
        Field(row.field, row.selector, row.attr, row.multi, header=row.export_name)
        for row in sorted(
            collect_settings(config_table), key=lambda row: (row.field_no, row.field)
        )
    ]


def select_fields(fields: Sequence[Field], *names: str) -> list[Field]:
    """Select fields by name so that a job extracts only what it needs."""
    fields_by_name = {field.name: field for field in fields}
    if missing := [name for name in names if name not in fields_by_name]:
        raise ValueError(f"no selector for {', '.join(missing)}")
    return [fields_by_name[name] for name in names]


def match_fields(pages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace `html` with an array of matched values per field, resolving links to absolute URLs.

    Each page is parsed once regardless of the number of fields; null HTML matches nothing. Spark
    cannot push filters or column pruning through this step, so select and filter before it.
    """
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    output_names = [column.name for column in (*passthrough_fields, *fields)]
    if len(set(output_names)) < len(output_names):
        raise ValueError(
            f"field names must differ from each other and from the columns: {output_names}"
        )
    array_type = ArrayType(StringType())
    arrow_list_type = pa.list_(pa.string())
    extracted_fields = [
        StructField(f.name, ArrayType(array_type) if f.within else array_type)
        for f in fields
    ]
    arrow_types = [
        pa.list_(arrow_list_type) if f.within else arrow_list_type for f in fields
    ]
    parse_page = make_page_parser(fields)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PAGES_PER_BATCH):
                chunk = batch.slice(offset, _PAGES_PER_BATCH)
                rows = [
                    parse_page(url.as_py(), html.as_py())
                    for url, html in zip(chunk["url"], chunk["html"])
                ]
                field_arrays = map(pa.array, zip(*rows), arrow_types)
                yield pa.record_batch(
                    [*chunk.drop_columns("html").columns, *field_arrays],
                    names=output_names,
                )
                # Python workers are reused across tasks and would otherwise retain memory from earlier batches.
                if not offset:
                    pa.system_memory_pool().release_unused()

    ship_package(pages.sparkSession)
    return pages.mapInArrow(
        parse_batches, StructType(passthrough_fields + extracted_fields)
    )


def make_page_parser(
    fields: Sequence[Field],
) -> Callable[[str | None, str | None], list[list]]:
    """Build the parser used by `match_fields`, which maps a page's URL and HTML to each field's values."""
    selectors = {
        css: compile_selector(css) for field in fields for css in field.selectors
    }

    def parse_page(url: str | None, html: str | None) -> list[list]:
        page = Page(html or "")
        matches = {css: selector.select(page) for css, selector in selectors.items()}
        return [_extract_field_values(field, page, matches, url) for field in fields]

    return parse_page


def _extract_field_values(
    field: Field, page: Page, matches: dict[str, list[Element]], url: str | None
) -> list:
    elements = matches[field.selector]
    values = [
        _extract_element_value(page, element, field.attr, url) for element in elements
    ]
    if field.within is None:
        return values
    values_by_container = {container: [] for container in matches[field.within]}
    for element, value in zip(elements, values):
        while element := element.parent:
            if element in values_by_container:
                values_by_container[element].append(value)
    return list(values_by_container.values())


def _extract_element_value(
    page: Page, element: Element, attr: str, url: str | None
) -> str | None:
    if attr == "text":
        return page.text_of(element)
    value = element.tag.attributes.get(attr)
    return (
        resolve_url(url, value)
        if value is not None and attr in _LINK_ATTRIBUTES
        else value
    )


def extract_profiles(pages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace `html` with one string column per field, using an empty string for missing values."""
    return match_fields(pages, fields).withColumns(
        {f.name: null_to_empty(f.value()) for f in fields}
    )


def is_blank_profile(fields: Sequence[Field]) -> Column:
    """Check whether all fields from `extract_profiles` are empty, e.g. for a login page."""
    return concat(*(field.name for field in fields)) == ""
