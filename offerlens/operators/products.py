"""Entity resolution from listing titles to items: a product in one variant and condition, or an accessory for it.

Titles are never compared pairwise. Their word n-grams are looked up in a phrase dictionary built from
catalog product names, plus the accessories and options extracted from
titles such as "Cover for ..." and "... (128GB, Sea Blue)".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substr,
    when,
)

from offerlens.functions.expressions import materialize_column
from offerlens.functions.prices import is_priced
from offerlens.functions.text import words
from offerlens.operators.history import ARRIVAL_ORDER_COLUMNS
from offerlens.operators.quantiles import price_distribution
from offerlens.operators.skew import join_summary, top_n_per_key
from offerlens.workspace import materialize

# Words that mark an item as not new, and words that mark an edition of a product.
CONDITION_WORDS = ("refurbished", "renewed", "used")
EDITION_WORDS = ("lite", "max", "mini", "plus", "pro", "ultra")

ITEM_KEY_COLUMNS = ("product", "accessory", "condition", "variant")

_MEASUREMENT_PATTERN = r"\A[0-9.]+\p{L}+\z"


def resolve_titles(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each distinct ``product_name`` to an item. Titles with no words are dropped.

    ``product`` is the longest catalog name in the title, falling back to the title's words up to its model number.
    ``variant`` lists the options that follow the product, in alphabetical order.
    """
    tokenized = (
        offers.select("product_name")
        .distinct()
        .withColumn("words", materialize_column(words("product_name")))
    )
    titles = materialize(tokenized.filter(size("words") > 0), "titles")
    phrases = materialize(
        _catalog_phrases(catalog).unionByName(_extract_title_phrases(titles)), "phrases"
    )
    return _extract_item_attributes(
        titles.join(_find_mentions(titles, phrases), "product_name", "left")
    )


def match_products(
    offers: DataFrame, catalog: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Match each titled listing to an item and compare its latest price with the item's best price.

    A listing is keyed by link, title and seller, across all searches. A price below ``1 / factor`` or above
    ``factor`` times the item's median, such as a monthly installment, is flagged as an outlier (``is_stray``)
    and excluded from the best price. Outlier detection requires at least three prices per item.
    """
    latest_offer = F.max(when(is_priced(), struct(*ARRIVAL_ORDER_COLUMNS, "price")))
    listings = offers.groupBy("link", "product_name", "platform").agg(
        latest_offer["price"].alias("price")
    )
    resolved = materialize(
        join_summary(listings, resolve_titles(offers, catalog), ["product_name"]),
        "resolved-listings",
    )

    reference_price = when(col("offer_count") >= 3, col("median_price")).alias(
        "typical"
    )
    medians = materialize(
        price_distribution(resolved.dropna(subset=["price"]), ITEM_KEY_COLUMNS).select(
            *ITEM_KEY_COLUMNS, reference_price
        ),
        "item-medians",
    )
    is_within_bounds = col("price").between(
        col("typical") / factor, col("typical") * factor
    )
    flagged = (
        join_summary(resolved, medians, ITEM_KEY_COLUMNS, "left")
        .withColumn("is_stray", is_within_bounds.eqNullSafe(False))
        .drop("typical")
    )
    item_stats = flagged.groupBy(*ITEM_KEY_COLUMNS).agg(
        count("*").alias("item_listings"),
        count_distinct("platform").alias("item_platforms"),
        F.min(when(~col("is_stray"), col("price"))).alias("item_best_price"),
    )
    return join_summary(flagged, item_stats, ITEM_KEY_COLUMNS).withColumn(
        "price_ratio", col("price") / col("item_best_price")
    )


def filter_comparable_offers(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep offers that match their search's target item, in any variant, and add the ``product`` column.

    Queries are parsed like titles, so they target a new unit unless they name an accessory or a condition. A query
    that names a product from the catalog or its own offers targets that product. Otherwise (e.g. after a typo),
    it targets the most frequent product in its results, restricted to the query's model number if it has one.
    """
    searches = offers.select("search_query").distinct()
    items = materialize(
        resolve_titles(offers.select("product_name").union(searches), catalog), "items"
    )
    query_items = items.join(
        searches, col("product_name") == col("search_query")
    ).select(
        "search_query",
        "accessory",
        "condition",
        "in_catalog",
        col("product").alias("named"),
    )
    resolved_offers = join_summary(
        offers, items.drop("in_catalog", "variant"), ["product_name"]
    )
    candidate_offers = join_summary(
        resolved_offers, query_items, ["search_query", "accessory", "condition"]
    )

    is_exact_match = col("product") == col("named")
    model_numbers = F.filter(
        words("named"),
        lambda word: word.rlike("[0-9]") & ~word.rlike(_MEASUREMENT_PATTERN),
    )
    is_fallback_match = ~col("in_catalog") & (
        size(array_except(model_numbers, words("product"))) == 0
    )
    candidate_products = (
        candidate_offers.groupBy("search_query", "product", "named", "in_catalog")
        .count()
        .filter(is_exact_match | is_fallback_match)
    )
    target_products = top_n_per_key(
        candidate_products,
        ["search_query"],
        [~is_exact_match, desc("count"), "product"],
        1,
        "place",
    )
    return join_summary(
        candidate_offers, target_products, ["search_query", "product"], "left_semi"
    ).select(*offers.columns, "product")


def _normalize_phrase(text: Column | str) -> Column:
    return array_join(words(text), " ").alias("phrase")


def _word_count(phrase: str) -> Column:
    return size(split(phrase, " "))


def _catalog_phrases(catalog: DataFrame) -> DataFrame:
    product_names = catalog.groupBy(_normalize_phrase("product_name")).agg(
        F.min("product_name").alias("label")
    )
    return product_names.withColumn("role", lit("product"))


def _extract_title_phrases(titles: DataFrame) -> DataFrame:
    """Extract options listed in parentheses and accessories named before "for <model>".

    There is no minimum frequency or maximum phrase length. If a title is truncated inside its parentheses, the
    options before the last comma are still extracted.
    """
    raw_options = split(
        regexp_extract("product_name", r"\(([^()]*)(?:\)|,\s)", 1), r",\s"
    )
    options = titles.select(explode(raw_options).alias("text")).select(
        _normalize_phrase("text"), lit("option").alias("role")
    )

    accessory = regexp_extract(
        _remove_condition_words(col("words")), r"\A(\D+?) for \D+ \S*[0-9]", 1
    )
    accessories = titles.select(
        accessory.alias("phrase"), lit("accessory").alias("role")
    )
    return (
        options.unionByName(accessories)
        .distinct()
        .select("phrase", col("phrase").alias("label"), "role")
    )


def _remove_condition_words(title_words: Column) -> Column:
    return array_join(
        F.filter(title_words, lambda word: ~word.isin(*CONDITION_WORDS)), " "
    )


def _find_mentions(titles: DataFrame, phrases: DataFrame) -> DataFrame:
    """Collect each title's phrase matches: ``role``, ``label``, and the 1-based ``start`` and ``length`` in words."""
    phrase_lengths = phrases.agg(collect_set(_word_count("phrase"))).scalar()
    ngrams = (
        titles.withColumn("length", explode(phrase_lengths))
        .filter(col("length") <= size("words"))
        .withColumn(
            "start", explode(sequence(lit(1), size("words") - col("length") + 1))
        )
        .select(
            "product_name",
            "start",
            "length",
            array_join(F.slice("words", "start", "length"), " ").alias("phrase"),
        )
    )
    return (
        join_summary(ngrams, phrases, ["phrase"])
        .groupBy("product_name")
        .agg(collect_list(struct("length", "start", "label", "role")).alias("mentions"))
    )


def _filter_mentions_by_role(role: str) -> Column:
    return F.filter(
        coalesce("mentions", array()), lambda mention: mention["role"] == role
    )


def _infer_uncatalogued_product() -> Column:
    """Infer a product mention from the words after any condition or accessory prefix.

    The mention runs through the first word containing a digit, or to the end of the title.
    """
    condition_pattern = rf"\A(?:(?:{'|'.join(CONDITION_WORDS)}) )*"
    accessory_prefix = regexp_extract("text", rf"{condition_pattern}(?:\D+? for )?", 0)
    has_accessory = size(_filter_mentions_by_role("accessory")) > 0
    prefix = when(has_accessory, accessory_prefix).otherwise(
        regexp_extract("text", condition_pattern, 0)
    )
    product_label = regexp_extract(substr("text", length(prefix) + 1), r"\A\D*+\S*", 0)
    return struct(
        size(split(product_label, " ")).alias("length"),
        size(split(prefix, " ")).alias("start"),
        product_label.alias("label"),
        lit("product").alias("role"),
    )


def _extract_item_attributes(titles: DataFrame) -> DataFrame:
    product_mention = col("named")
    product_end = product_mention["start"] + product_mention["length"]

    def get_end_position(mention: Column) -> Column:
        return mention["start"] + mention["length"]

    def is_standalone_accessory(accessory: Column) -> Column:
        """Check whether the accessory precedes the product, or ends a title that is not a bundle (no "with")."""
        is_suffix = (accessory["start"] >= product_end) & (
            get_end_position(accessory) > size("words")
        )
        return (get_end_position(accessory) <= product_mention["start"]) | (
            is_suffix & ~array_contains("words", "with")
        )

    def is_inferred_option(word: Column, index: Column) -> Column:
        """Check for a measurement or edition word after the product that no dictionary option covers."""
        position = index + 1
        is_covered = exists(
            "options",
            lambda option: (option["start"] <= position)
            & (position < get_end_position(option)),
        )
        return (
            (position >= product_end)
            & ~is_covered
            & (word.rlike(_MEASUREMENT_PATTERN) | word.isin(*EDITION_WORDS))
        )

    prefix = _remove_condition_words(F.slice("words", 1, product_mention["start"] - 1))
    explicit_accessory = nullif(regexp_extract(prefix, r"\A(.+) for\z", 1), lit(""))
    accessory = coalesce(
        explicit_accessory,
        array_max(
            F.filter(_filter_mentions_by_role("accessory"), is_standalone_accessory)
        )["label"],
    )
    options = array_sort(
        array_union("options.label", F.filter("words", is_inferred_option))
    )
    conditions = array_intersect(lit(list(CONDITION_WORDS)), "words")
    return (
        titles.withColumns(
            {
                "text": array_join("words", " "),
                "catalogued": array_max(_filter_mentions_by_role("product")),
            }
        )
        .withColumn("named", coalesce("catalogued", _infer_uncatalogued_product()))
        .withColumn(
            "options",
            F.filter(
                _filter_mentions_by_role("option"),
                lambda option: option["start"] >= product_end,
            ),
        )
        .withColumn("accessory", accessory)
        .select(
            "product_name",
            product_mention["label"].alias("product"),
            col("catalogued").isNotNull().alias("in_catalog"),
            "accessory",
            coalesce(get(conditions, 0), lit("new")).alias("condition"),
            when(col("accessory").isNull(), array_join(options, ", "))
            .otherwise("")
            .alias("variant"),
        )
    )
