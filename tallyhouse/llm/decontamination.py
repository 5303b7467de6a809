"""Detect benchmark questions in a corpus, even with changed numbers, names and units, using only Spark built-ins.

Documents and benchmark items are normalised to templates in which those tokens become typed placeholders (slots).
Sliding windows over the templates are hashed and joined, and each match aligns an item with a document at one offset.
The full item is then compared with the document at that offset. An alignment is a leak if it is long enough and its
slots are substituted consistently: where the item repeats a value, the document must repeat its replacement.

A replacement with a different token count shifts all later tokens. To handle this, templates are also joined and
compared in folded form, which collapses each run of same-type placeholders into one slot. Alignments at nearby offsets
are also chained, which tolerates a few other inserted or deleted words.

A change in capitalisation changes the template, so windows are also joined with names treated as literal tokens.

A window containing only placeholders has no literal tokens to match on, so its values are used as the join key instead.
Otherwise every numeric table in the corpus would join to every list of numbers in the benchmark, at every offset. Once
any window has aligned the item, such a list is compared by template like the rest of the item.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_position,
    arrays_zip,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import (
    left_join_to_docs,
    explode_range,
    row_key,
    valid_utf8_text,
)
from tallyhouse.operators import joins
from tallyhouse.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, and units common in word problems along with their usual abbreviations.
NUMBER_WORDS = tuple(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split()
)
_REGULAR_UNITS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree calorie joule watt volt""".split()
UNITS = (
    *_REGULAR_UNITS,
    *(f"{unit}s" for unit in _REGULAR_UNITS),
    *"inch inches foot feet penny pence yen percent celsius fahrenheit kelvin".split(),
    *"mm cm m km ft yd mg g kg oz lb lbs ml l sec min hr hrs mph kph kw kwh usd eur gbp % ° $ € £ ¥ ₹".split(),
)

# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words. Ranges are faster than script names.
_UNSPACED = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{3005}-\x{312F}\x{31F0}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
_WORD = r"[a-z[\p{L}\p{M}&&[^" + _UNSPACED + "]]]+"
_TOKEN = _WORD + r"|\p{L}\p{M}*|[0-9]+(?:[.,][0-9]+){0,8}|[%°$€£¥₹]"
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"

_NUMBER_CODE, _UNIT_CODE, _NAME_CODE = -1, -2, -3

_TEXT_AND_ITEM = ("row_key", "item_id", "wording", "item_length")
_MEASURES = (
    "token_start",
    "token_end",
    "matched_tokens",
    "changed_slots",
    "slot_consistency",
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Templates are joined on windows of ``window`` tokens; a shorter item is a single window. An alignment must cover
    ``min_tokens`` tokens, or all of a shorter item. Unless that many match verbatim, slot consistency must be at least
    ``min_consistency`` and one of the following must hold: at most ``max_changed_share`` of the matched tokens differ;
    at least ``(1 - max_changed_share) * min_tokens`` literal (non-slot) tokens match; or the full item is matched and
    has at least ``min_wording`` literal tokens.

    Alignments whose offsets are at most ``max_shift`` tokens apart form a chain, which is a leak if the whole chain or
    any of its alignments meets these rules. Items shorter than ``min_item_tokens`` tokens would cause many false
    positives, so they only match texts with exactly the same tokens.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    max_changed_share: float = 0.5
    min_consistency: float = 0.6
    max_shift: int = 3
    min_wording: int = 3

    def __post_init__(self):
        if (
            min(self.window, self.min_tokens, self.min_item_tokens, self.min_wording)
            < 1
        ):
            raise ValueError(f"numbers of tokens must be positive: {self}")


def tokens(text: Column) -> Column:
    """Tokenize text into words, numbers and unit symbols, dropping punctuation and whitespace.

    In scripts that are written without spaces, each character is a token.
    """
    return regexp_extract_all(text, lit(_TOKEN), 0)


def canonicalize_token(token: Column) -> Column:
    """Replace a number, unit or capitalised word with a typed placeholder, and lowercase any other token."""
    return _value_by_slot_type(token, lower(token), NUMBER, UNIT, NAME).otherwise(
        lower(token)
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` item (``item_id``, ``text``) in a document.

    Columns: ``row_key``, ``item_id``, the document span ``token_start`` to ``token_end``, ``matched_tokens``,
    ``changed_slots`` (0 for a verbatim copy) and ``slot_consistency``: the fraction of value repetitions in the item
    for which the document also repeats a replacement of that value, or 1 if no value repeats.
    """
    items = materialize(_build_item_forms(benchmark, rules))
    index = materialize(_item_windows(items, rules))
    widths = sorted(row[0] for row in index.select("width").distinct().collect()) or [
        rules.window
    ]
    texts = docs.select(row_key(), valid_utf8_text())
    hashes = array(*_unfolded_window_hashes(rules), _folded_window_hash())
    windows = _explode_windows(
        _with_templates(texts).withColumn("width", explode(lit(widths))), hashes
    )
    matches = _join_lookup(
        windows.select("row_key", "start", "window"), index, "window"
    )
    passages = _join_lookup(
        _extract_aligned_passages(texts, _alignments(matches)),
        _reference_items(items),
        "form",
    )

    alignments = _with_match_metrics(_compare_passages(passages, rules))
    is_verbatim = col("verbatim_tokens") >= _min_required_tokens(rules)
    is_leak = _is_template_match(rules) | when(
        col("is_folded"), _is_shortened_match(rules)
    ).otherwise(is_verbatim)
    chains = _with_match_metrics(
        _chain_alignments(alignments.withColumn("is_leak", is_leak), rules.max_shift)
    )
    return chains.filter(col("is_leak") | _is_template_match(rules)).select(
        "row_key", "item_id", *_MEASURES
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and the longest leak (see :func:`find_leaks`) per row.

    Ties are broken by smallest item id, then earliest position. Clean texts, including null and empty ones, get
    ``n_items`` 0 and null leak columns. Long texts are not truncated. Rows with the same id, including a null id, are
    treated as parts of one document and all get its combined result. Null and empty items never match, and repeated
    items are deduplicated. Other columns are ignored. An empty benchmark flags nothing; empty ``docs`` give an empty
    result.
    """
    details = struct("item_id", *_MEASURES)
    leaks_by_doc = find_leaks(docs, benchmark, rules).groupBy("row_key.doc_id")
    summaries = leaks_by_doc.agg(
        size(collect_set(struct("item_id"))).cast("long").alias("n_items"),
        min_by(details, struct(-col("matched_tokens"), details)).alias("longest"),
    )
    return left_join_to_docs(docs, summaries).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "longest.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows whose text contains no benchmark item, unchanged. Rows sharing an id are checked separately."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, rules).select("row_key").distinct()
    )
    if joins.is_broadcastable(contaminated_keys):
        contaminated_keys = broadcast(contaminated_keys)
    return (
        docs.select(row_key(), struct("*").alias("row"))
        .join(contaminated_keys, "row_key", "left_anti")
        .select("row.*")
    )


def _value_by_slot_type(
    token: Column, lowered: Column, number: object, unit: object, name: object
) -> Column:
    """Return ``number``, ``unit`` or ``name`` according to the token's slot type, or null for a literal token."""
    return (
        when(
            F.ascii(token).between(ord("0"), ord("9")) | lowered.isin(*NUMBER_WORDS),
            number,
        )
        .when(lowered.isin(*UNITS), unit)
        .when((token != lowered) & token.rlike(_CAPITALISED), name)
    )


def _token_code(token: Column, lowered: Column) -> Column:
    """Encode a token's :func:`canonicalize_token` form as an integer. Only placeholders have negative codes."""
    return _value_by_slot_type(
        token, lowered, _NUMBER_CODE, _UNIT_CODE, _NAME_CODE
    ).otherwise(_word_code(lowered))


def _word_code(lowered: Column) -> Column:
    return shiftrightunsigned(xxhash64(lowered), 1)


def _with_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with lowercase ``tokens`` and a ``template`` containing one code per token.

    Also adds two template variants: ``folded``, and ``caseless``, which encodes names as literal tokens.
    """
    tokenized = texts.withColumn("written", tokens(col("text")))
    lowered = tokenized.withColumn(
        "tokens", transform("written", lambda token: lower(token))
    )
    encoded = lowered.withColumn(
        "template", zip_with("written", "tokens", _token_code)
    ).drop("text", "written")
    folded = F.filter(
        "template", lambda code, place: ~_is_repeated_placeholder(code, place)
    )
    return encoded.withColumns(
        {"folded": folded, "caseless": zip_with("template", "tokens", _caseless_code)}
    )


def _caseless_code(code: Column, lowered: Column) -> Column:
    return when(code == _NAME_CODE, _word_code(lowered)).otherwise(code)


def _is_repeated_placeholder(code: Column, place: Column) -> Column:
    return ((code < 0) & (code == get("template", place - 1))).eqNullSafe(True)


def _run_bounds() -> Column:
    """Return the start token index of each code in the folded template, followed by the end index of the last."""
    positions = sequence(lit(0), size("template"))
    return F.filter(
        positions,
        lambda place: ~_is_repeated_placeholder(get("template", place), place),
    )


def _window_slice(name: str) -> Column:
    return F.slice(name, col("start") + 1, col("width"))


def _has_literal_tokens(name: str) -> Column:
    return (get(name, "start") >= 0) | (array_max(_window_slice(name)) >= 0)


def _unfolded_window_hashes(rules: MatchRules) -> list[Column]:
    """Return a window's case-insensitive hash and, if it has both names and literal tokens, its template hash.

    Very short texts are hashed in full instead, so they only match texts with identical tokens.
    """
    is_short = size("tokens") < rules.min_item_tokens
    caseless_hash = (
        when(is_short, xxhash64(lit("whole text"), "tokens"))
        .when(_has_literal_tokens("caseless"), xxhash64(_window_slice("caseless")))
        .otherwise(xxhash64(_window_slice("tokens")))
    )
    has_names_and_literals = array_contains(
        _window_slice("template"), _NAME_CODE
    ) & _has_literal_tokens("template")
    return [
        caseless_hash,
        when(~is_short & has_names_and_literals, xxhash64(_window_slice("template"))),
    ]


def _folded_window_hash() -> Column:
    in_bounds = col("start") + col("width") <= size("folded")
    return when(
        in_bounds & _has_literal_tokens("folded"),
        xxhash64(lit("folded"), _window_slice("folded")),
    )


def _explode_windows(templates: DataFrame, hashes: Column) -> DataFrame:
    """Explode into sliding windows of ``width`` codes, with one row per ``start`` index and ``window`` hash."""
    starts = templates.withColumn(
        "start", explode_range(size("template") - col("width") + 1)
    )
    return starts.withColumn("window", explode(hashes)).filter("window IS NOT NULL")


def _join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, shuffling ``rows`` only if ``lookup`` is too large to broadcast."""
    if joins.is_broadcastable(lookup):
        return rows.join(broadcast(lookup), key)
    return joins.prefilter_by_batch_keys(rows, lookup, [key]).join(lookup, key)


def _build_item_forms(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build one row per item and ``form``: unfolded, folded, and lowercased then folded, which has no name slots."""
    items = (
        benchmark.select("item_id", valid_utf8_text())
        .distinct()
        .withColumn("wording", xxhash64("text"))
    )
    case_variants = posexplode(array_distinct(array("text", lower("text")))).alias(
        "is_lowered", "text"
    )
    item_variants = items.select("item_id", "wording", case_variants).withColumn(
        "is_lowered", col("is_lowered") > 0
    )
    forms = _with_templates(item_variants).withColumn(
        "is_folded", explode(lit([False, True]))
    )
    forms_with_lengths = forms.filter("is_folded OR NOT is_lowered").withColumns(
        {
            "form": xxhash64("wording", "is_folded", "is_lowered"),
            "item_length": size("tokens"),
            "extent": size(_form_codes()),
        }
    )
    return forms_with_lengths.filter(
        col("extent") >= when(col("is_folded"), rules.min_item_tokens).otherwise(1)
    )


def _form_codes() -> Column:
    return when(col("is_folded"), col("folded")).otherwise(col("template"))


def _item_windows(items: DataFrame, rules: MatchRules) -> DataFrame:
    """Build the window hash index over all item forms."""
    hashes = when(col("is_folded"), array(_folded_window_hash())).otherwise(
        array(*_unfolded_window_hashes(rules))
    )
    windows = _explode_windows(
        items.withColumn("width", least("extent", lit(rules.window))), hashes
    )
    return windows.selectExpr(
        "window", "width", "form", "is_folded", "extent", "start AS item_start"
    ).distinct()


def _alignments(matches: DataFrame) -> DataFrame:
    """Collect the distinct ``alignments`` per matched text: an item ``form`` and its ``offset``, measured in codes."""
    alignment = struct(
        "form",
        "is_folded",
        "extent",
        (col("start") - col("item_start")).alias("offset"),
    )
    return matches.groupBy("row_key").agg(collect_set(alignment).alias("alignments"))


def _extract_aligned_passages(texts: DataFrame, alignments: DataFrame) -> DataFrame:
    """Extract the ``codes``, ``bounds`` and ``tokens`` of the document span for each alignment.

    Only texts with an alignment are re-tokenized.
    """
    aligned = _with_templates(
        _join_lookup(texts, materialize(alignments), "row_key")
    ).withColumn("bounds", _run_bounds())
    code_start = greatest("offset", lit(0))
    extent = col("extent")
    token_bounds = sequence(code_start, least(code_start + extent, size("tokens")))
    bounds = when(
        col("is_folded"), F.slice("bounds", code_start + 1, extent + 1)
    ).otherwise(token_bounds)
    spans = aligned.select("*", inline("alignments")).withColumn("bounds", bounds)
    start = element_at("bounds", 1)
    end = element_at("bounds", -1)
    passage_cols = {
        "codes": F.slice(_form_codes(), code_start + 1, extent),
        "tokens": F.slice("tokens", start + 1, end - start),
    }
    return spans.withColumns(passage_cols).select(
        "row_key", "form", "offset", "bounds", *passage_cols
    )


def _reference_items(items: DataFrame) -> DataFrame:
    """Select the item columns needed for comparison with passages."""
    bounds = when(col("is_folded"), _run_bounds()).otherwise(
        sequence(lit(0), "item_length")
    )
    item_cols = {
        "item_codes": _form_codes(),
        "item_bounds": bounds,
        "item_tokens": col("tokens"),
    }
    forms = items.withColumns(item_cols)
    return forms.select(
        "form",
        "item_id",
        "wording",
        "item_length",
        "is_folded",
        "is_lowered",
        *item_cols,
    )


def _matched_positions(
    predicate: Callable[[Column], Column], window_size: int
) -> Column:
    """Return the item code positions in runs that satisfy ``predicate`` and span at least one window."""
    length = size("item_codes")
    gaps = F.filter(
        sequence(lit(-1), length), lambda place: ~predicate(place).eqNullSafe(True)
    )

    def get_positions_between(gap: Column, next_gap: Column) -> Column:
        is_long_enough = next_gap - gap > least(length, lit(window_size))
        return when(is_long_enough, sequence(gap + 1, next_gap - 1)).otherwise(array())

    return flatten(zip_with(gaps, F.slice(gaps, 2, length + 1), get_positions_between))


def _compare_passages(passages: DataFrame, rules: MatchRules) -> DataFrame:
    """Compare each passage with its item and return the matched span, token ``pairs`` and ``offset`` in tokens."""
    code_shift = least("offset", lit(0))
    passage_start = get("bounds", 0)

    def get_item_tokens(run: Column) -> Column:
        start = get("item_bounds", run)
        end = get("item_bounds", run + 1)
        return F.slice("item_tokens", start + 1, end - start)

    def get_passage_tokens(run: Column) -> Column:
        start = get("bounds", run + code_shift)
        end = get("bounds", run + code_shift + 1)
        return F.slice("tokens", start - passage_start + 1, end - start)

    def tokens_match(run: Column) -> Column:
        return get_item_tokens(run) == get_passage_tokens(run)

    def codes_or_tokens_match(run: Column) -> Column:
        return (
            get("item_codes", run) == get("codes", run + code_shift)
        ) | tokens_match(run)

    # Lowercased forms have no name slots, so a passage with names would bypass the slot checks if compared with them.
    comparable = passages.filter(
        ~(col("is_lowered") & array_contains("codes", _NAME_CODE))
    )
    with_verbatim_count = comparable.withColumn(
        "verbatim_tokens", size(_matched_positions(tokens_match, rules.window))
    )
    runs = with_verbatim_count.withColumn(
        "run", explode(_matched_positions(codes_or_tokens_match, rules.window))
    )
    runs_with_tokens = runs.withColumns(
        {
            "asked_run": get_item_tokens(col("run")),
            "found_run": get_passage_tokens(col("run")),
        }
    )
    aligned_tokens = runs_with_tokens.select(
        "*", posexplode("asked_run").alias("rank", "asked")
    ).withColumn("partner", _aligned_token())
    pair = struct(
        (get("item_bounds", "run") + col("rank")).alias("place"),
        "asked",
        get("found_run", "partner").alias("found"),
        (get("item_codes", "run") < 0).alias("is_slot"),
    )
    token_pairs = aligned_tokens.withColumns(
        {
            "pair": pair,
            "position": get("bounds", col("run") + code_shift) + col("partner"),
        }
    )
    return token_pairs.groupBy(
        *_TEXT_AND_ITEM, "form", "is_folded", col("offset").alias("code_offset")
    ).agg(
        F.min(col("position") - col("pair.place")).alias("offset"),
        F.min("position").alias("token_start"),
        (F.max("position") + 1).alias("token_end"),
        F.max("verbatim_tokens").alias("verbatim_tokens"),
        collect_set("pair").alias("pairs"),
    )


def _aligned_token() -> Column:
    """Return the index in ``found_run`` aligned with ``asked``, the item token at index ``rank`` in ``asked_run``.

    If the runs differ in length, an unchanged token aligns with itself. Added tokens are split in order among the
    removed tokens, and each removed token aligns with the last one assigned to it.
    """
    item_token = col("asked")
    passage_run = col("found_run")
    removed = array_except("asked_run", passage_run)
    added = array_except(passage_run, "asked_run")
    replacement_pos = ceil(
        try_divide(array_position(removed, item_token) * size(added), size(removed))
    ).cast("int")
    replacement = coalesce(get(added, replacement_pos - 1), element_at(passage_run, -1))
    token = when(array_contains(passage_run, item_token), item_token).otherwise(
        replacement
    )
    equal_length_index = when(size("asked_run") == size(passage_run), col("rank"))
    return equal_length_index.otherwise(
        array_position(passage_run, token).cast("int") - 1
    )


def _chain_alignments(alignments: DataFrame, max_shift: int) -> DataFrame:
    """Merge alignments at nearby offsets into chains with a span, ``pairs`` and ``is_leak`` if any member is a leak.

    If several alignments cover an item token, an exact match is preferred, then the last aligned token. Folded
    alignments have imprecise boundaries, so they are only used for leaks that no unfolded alignment detects.
    """
    offset_window = Window.partitionBy(*_TEXT_AND_ITEM).orderBy("offset")
    candidates = alignments.filter("is_leak OR NOT is_folded")
    with_gap_flag = candidates.withColumn(
        "is_apart", col("offset") - lag("offset").over(offset_window) > max_shift
    )
    chained = with_gap_flag.withColumn(
        "chain", count_if("is_apart").over(offset_window)
    )
    has_unfolded_leak = bool_or(expr("is_leak AND NOT is_folded")).over(
        Window.partitionBy(*_TEXT_AND_ITEM, "chain")
    )
    filtered = chained.withColumn("is_shown", has_unfolded_leak).filter(
        "NOT (is_folded AND is_shown)"
    )
    token_pairs = filtered.withColumn("pair", explode("pairs"))
    agg_exprs = [
        F.min("token_start").alias("token_start"),
        F.max("token_end").alias("token_end"),
        bool_or("is_leak").alias("is_leak"),
    ]
    best_pair = max_by(
        "pair", struct(expr("pair.asked = pair.found"), "is_folded", "offset", "pair")
    ).alias("pair")
    best_per_position = token_pairs.groupBy(*_TEXT_AND_ITEM, "chain", "pair.place").agg(
        *agg_exprs, best_pair
    )
    return best_per_position.groupBy(*_TEXT_AND_ITEM, "chain").agg(
        *agg_exprs, collect_list("pair").alias("pairs")
    )


def _with_match_metrics(spans: DataFrame) -> DataFrame:
    """Add ``matched_tokens``, ``changed_slots`` and ``slot_consistency`` to alignments or chains."""
    with_slots = spans.withColumn(
        "slots", F.filter("pairs", lambda pair: pair["is_slot"])
    )
    repeats = size("slots") - size(array_distinct("slots.asked"))
    consistent_repeats = size("slots") - size(
        array_distinct(arrays_zip("slots.asked", "slots.found"))
    )
    return with_slots.withColumns(
        {
            "matched_tokens": least(
                size(array_distinct("pairs.place")), expr("token_end - token_start")
            ),
            "changed_slots": size(
                F.filter("slots", lambda slot: slot["asked"] != slot["found"])
            ),
            "slot_consistency": coalesce(
                try_divide(consistent_repeats, repeats), lit(1.0)
            ),
        }
    )


def _min_required_tokens(rules: MatchRules) -> Column:
    return least(lit(rules.min_tokens), col("item_length"))


def _is_full_match() -> Column:
    return size("pairs") == col("item_length")


def _has_enough_overlap(rules: MatchRules) -> Column:
    n_literals = size("pairs") - size("slots")
    return (
        (col("changed_slots") <= rules.max_changed_share * col("matched_tokens"))
        | (n_literals >= (1 - rules.max_changed_share) * rules.min_tokens)
        | (_is_full_match() & (n_literals >= rules.min_wording))
    )


def _is_consistent_match(rules: MatchRules) -> Column:
    return _has_enough_overlap(rules) & (
        col("slot_consistency") >= rules.min_consistency
    )


def _is_template_match(rules: MatchRules) -> Column:
    return (
        col("matched_tokens") >= _min_required_tokens(rules)
    ) & _is_consistent_match(rules)


def _is_shortened_match(rules: MatchRules) -> Column:
    """Check for a full item match, relaxing the minimum token count to allow for shorter replacement values."""
    is_long_enough = col("matched_tokens") >= (
        1 - rules.max_changed_share
    ) * _min_required_tokens(rules)
    return _is_full_match() & is_long_enough & _is_consistent_match(rules)
