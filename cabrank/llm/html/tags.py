"""HTML tag names, grouped by parsing and rendering behavior."""


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


VOID = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")
# These elements are implied when their tags are omitted, and have no layout of their own.
IMPLIED = _tag_set("html head body colgroup")
FOREIGN = _tag_set("svg math")

HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
PREFORMATTED = _tag_set("listing pre textarea xmp")
CELLS = _tag_set("td th")
TABLE_SECTIONS = _tag_set("thead tbody tfoot")
TABLE_STRUCTURE = TABLE_SECTIONS | _tag_set("table tr")
TABLE_PARTS = TABLE_SECTIONS | CELLS | _tag_set("caption tr")

PARAGRAPHS = (
    HEADINGS | LISTS | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCKS = PARAGRAPHS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend "
    "li main nav search section summary"
)
LINE_BREAKING = BLOCKS | _tag_set("caption optgroup option textarea")

# Browsers with scripting and media support don't render the contents of these elements.
NON_RENDERED = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
