"""Schema definitions for the tables in a corpus directory."""

from storemetrics.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ("doc_id",),
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int", ("doc_id",))
BENCHMARK = Table("benchmark", "item_id bigint, text string", ("item_id",))
PAGES = Table("pages", "page_id bigint, url string, html string", ("page_id",))
