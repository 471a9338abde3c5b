"""Validate JSON values against JSON Schemas using Spark's variant functions; both may vary per row.

The schemas are first scanned for the keywords used at each nesting level, and the validation expression
includes only those. Any keyword in :data:`UNSUPPORTED_KEYWORDS` is reported wherever it applies, so
that no value passes because a rule was skipped. Annotations such as ``description`` and ``format`` and
unknown keywords are ignored, per the spec. A ``$ref`` must point into its own schema, and a ``pattern``
is parsed as a Java regular expression; an invalid pattern or an unresolvable reference fails validation.
"""

from collections.abc import Callable, Sequence, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import materialize_with_aggregates

# Each property, combinator branch and reference counts as one nesting level.
MAX_LEVELS = 16
# The lower and upper bound keywords for each JSON type.
BOUNDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
    "object": ("minProperties", "maxProperties"),
}
# Maps each combinator keyword to a predicate on the number of subschemas that a value matches.
COMBINATORS = {
    "anyOf": lambda count: count > 0,
    "oneOf": lambda count: count == 1,
    "not": lambda count: count == 0,
}
# The spec's remaining validation keywords, split into supported and unsupported.
SUPPORTED_KEYWORDS = """type enum const required exclusiveMinimum exclusiveMaximum multipleOf pattern uniqueItems
    properties additionalProperties prefixItems items allOf $ref""".split()
UNSUPPORTED_KEYWORDS = """if contains patternProperties propertyNames dependencies dependentRequired dependentSchemas
    additionalItems unevaluatedItems unevaluatedProperties $dynamicRef $recursiveRef""".split()

_KEYWORDS = [
    *SUPPORTED_KEYWORDS,
    *COMBINATORS,
    *(name for pair in BOUNDS.values() for name in pair),
    *UNSUPPORTED_KEYWORDS,
]
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_OBJECT_TYPE = "map<string, variant>"
_ARRAY_TYPE = "array<variant>"
_NODES_TYPE = "array<struct<path: string, value: variant, schema: variant, kind: string, via: string>>"
# Spark resolves nested lambdas one at a time and by default stops after 100 iterations. Each level needs up to 8.
_ANALYZER_ITERATIONS_KEY = "spark.sql.analyzer.maxIterations"
_ANALYZER_ITERATIONS_PER_LEVEL = 10


def collect_keywords_by_level(
    schemas_df: DataFrame, max_levels: int = MAX_LEVELS
) -> list[set[str]]:
    """Return the keywords used at each nesting level by the JSON strings in the ``schema`` column.

    Recursive schemas have unbounded depth, so anything nested beyond ``max_levels`` is reported as ``too deep``.
    Increases the session's analyzer iteration limit if it is too low for the number of levels.
    """
    schema = F.try_parse_json("schema")
    root = F.try_parse_json("root")
    keywords_by_level = []
    usage_aggs = [F.bool_or(F.array_contains("names", name)) for name in _KEYWORDS]
    subschemas = F.concat(
        F.map_values(
            F.coalesce(_get_keyword(schema, "properties", _OBJECT_TYPE), F.create_map())
        ),
        *(
            _get_subschemas(schema, name, root)
            for name in ("additionalProperties", "items", "allOf", "$ref", *COMBINATORS)
        ),
        _get_prefix_items(schema),
    )
    schemas_df = schemas_df.select("schema", F.col("schema").alias("root"))
    while len(keywords_by_level) < max_levels:
        level_df = (
            schemas_df.filter(schema.isNotNull())
            .distinct()
            .withColumn("names", F.json_object_keys("schema"))
        )
        level_df = level_df.withColumn(
            "inner", F.transform(F.array_compact(subschemas), lambda x: F.to_json(x))
        )
        schemas_df, (n_subschemas, *is_used) = materialize_with_aggregates(
            level_df, F.sum(F.array_size("inner")), *usage_aggs
        )
        keywords_by_level.append(
            {name for name, used in zip(_KEYWORDS, is_used) if used}
        )
        if not n_subschemas:
            break
        schemas_df = schemas_df.select(F.explode("inner").alias("schema"), "root")
    conf = schemas_df.sparkSession.conf
    required_iterations = _ANALYZER_ITERATIONS_PER_LEVEL * (len(keywords_by_level) + 2)
    if required_iterations > int(conf.get(_ANALYZER_ITERATIONS_KEY)):
        conf.set(_ANALYZER_ITERATIONS_KEY, required_iterations)
    return keywords_by_level


def violations(
    value: Column, schema: Column, keywords_by_level: Sequence[Set[str]]
) -> Column:
    """Return an array with one message per failing keyword, such as ``$.stops[2]: type``.

    ``keywords_by_level`` is the result of :func:`collect_keywords_by_level`.
    """
    return _bind_once(
        _make_node(F.lit("$"), value, schema),
        lambda node: _find_violations(node, schema, keywords_by_level),
    )


def _find_violations(
    node: Column, root: Column, keywords_by_level: Sequence[Set[str]]
) -> Column:
    def format_errors(conditions: dict[str, Column]) -> Column:
        messages = [
            F.when(condition, F.concat(node["path"], F.lit(f": {name}")))
            for name, condition in conditions.items()
        ]
        return F.array_compact(F.array(*messages))

    if not keywords_by_level:
        return format_errors({"too deep": node["schema"].isNotNull()})
    keywords, *remaining_levels = keywords_by_level
    conditions = {
        name: condition
        for name, condition in _keyword_failure_conditions(node, root).items()
        if name in keywords
    }
    conditions |= {
        f"{name} is not checked": _has_keyword(node["schema"], name)
        for name in UNSUPPORTED_KEYWORDS
        if name in keywords
    }
    node_errors = format_errors(
        {"not allowed": ~node["schema"].try_cast("boolean"), **conditions}
    )
    children = _children(node, root, keywords)
    if not children:
        return node_errors

    def validate_child(child: Column) -> Column:
        return F.struct(
            child["via"].alias("via"),
            _find_violations(child, root, remaining_levels).alias("found"),
        )

    def merge_results(results: Column) -> Column:
        def combinator_fails(name: str) -> Column:
            matches = F.filter(
                results,
                lambda result: (result["via"] == name)
                & (F.array_size(result["found"]) == 0),
            )
            return _has_keyword(node["schema"], name) & ~COMBINATORS[name](
                F.array_size(matches)
            )

        def propagate_errors(result: Column) -> Column:
            """Return a child's errors. Combinator branches may fail, so they propagate only skipped checks."""
            must_match = ~result["via"].isin(*COMBINATORS)
            return F.filter(
                result["found"],
                lambda message: must_match | message.rlike("(too deep|not checked)$"),
            )

        combinator_errors = format_errors(
            {name: combinator_fails(name) for name in COMBINATORS if name in keywords}
        )
        return F.concat(
            combinator_errors, F.flatten(F.transform(results, propagate_errors))
        )

    results = F.transform(F.concat(*children), validate_child)
    return F.concat(
        node_errors,
        (
            _bind_once(results, merge_results)
            if keywords & COMBINATORS.keys()
            else F.flatten(results["found"])
        ),
    )


def _make_node(path: Column, value: Column, schema: Column, via: str = "") -> Column:
    """Build a struct of a value with its path, schema and JSON type.

    ``via`` is the keyword, if any, that applied this subschema to the same value as the parent node.
    """
    type_lookup = F.create_map(
        *(F.lit(part) for pair in _TYPE_BY_FIRST_CHARACTER.items() for part in pair)
    )
    json_type = F.coalesce(
        F.try_element_at(type_lookup, F.substring(F.to_json(value), 1, 1)),
        F.lit("number"),
    )
    fields = {
        "path": path,
        "value": value,
        "schema": schema,
        "kind": json_type,
        "via": F.lit(via),
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _children(node: Column, root: Column, keywords: Set[str]) -> list[Column]:
    """Return arrays of child nodes for subschemas of the same value, object properties and array items."""
    path = node["path"]
    value = node["value"]
    schema = node["schema"]

    def make_subschema_nodes(name: str) -> Column:
        return F.transform(
            _get_subschemas(schema, name, root),
            lambda subschema: _make_node(path, value, subschema, name),
        )

    def make_property_node(entry: Column) -> Column:
        declared_schema = F.try_element_at(
            _get_keyword(schema, "properties", _OBJECT_TYPE), entry["key"]
        )
        property_schema = F.coalesce(
            declared_schema, _get_keyword(schema, "additionalProperties")
        )
        return _make_node(
            F.concat_ws(".", path, entry["key"]), entry["value"], property_schema
        )

    def make_item_node(item: Column, index: Column) -> Column:
        item_schema = F.coalesce(
            F.get(_get_prefix_items(schema), index), _get_keyword(schema, "items")
        )
        return _make_node(
            F.concat(path, F.lit("["), index.cast("string"), F.lit("]")),
            item,
            item_schema,
        )

    def when_type(json_type: str, nodes: Column) -> Column:
        return F.when(node["kind"] == json_type, nodes).otherwise(
            _typed_empty_array(_NODES_TYPE)
        )

    children = [
        make_subschema_nodes(name)
        for name in ("allOf", "$ref", *COMBINATORS)
        if name in keywords
    ]
    if keywords & {"properties", "additionalProperties"}:
        children.append(
            when_type(
                "object",
                F.transform(
                    F.map_entries(value.try_cast(_OBJECT_TYPE)), make_property_node
                ),
            )
        )
    if keywords & {"prefixItems", "items"}:
        children.append(
            when_type("array", F.transform(value.try_cast(_ARRAY_TYPE), make_item_node))
        )
    return children


def _keyword_failure_conditions(node: Column, root: Column) -> dict[str, Column]:
    """Map each keyword to a condition that is true when the node's schema has it and the value violates it."""
    value = node["value"]
    schema = node["schema"]
    json_type = node["kind"]
    number = value.try_cast("double")
    text = value.try_cast("string")
    elements = value.try_cast(_ARRAY_TYPE)
    keys = F.map_keys(value.try_cast(_OBJECT_TYPE))

    def is_of_type(name: Column) -> Column:
        return (name == json_type) | (
            (name == "integer") & (json_type == "number") & (number % 1 == 0)
        )

    allowed_types = F.coalesce(
        _get_keyword(schema, "type", "array<string>"),
        F.array(_get_keyword(schema, "type", "string")),
    )
    # Try decimals first, since 0.3 is not a multiple of 0.1 in floating point.
    remainders = [
        F.try_mod(value.try_cast(dtype), _get_keyword(schema, "multipleOf", dtype))
        for dtype in ("decimal(38, 18)", "double")
    ]
    # Matching against an invalid pattern would fail the job. Compiling it first yields null instead.
    pattern = F.try_reflect(
        F.lit("java.util.regex.Pattern"),
        F.lit("compile"),
        _get_keyword(schema, "pattern", "string"),
    )
    distinct_elements = F.array_distinct(F.transform(elements, _to_canonical_json))
    conditions = {
        "type": ~F.exists(allowed_types, is_of_type),
        "enum": ~F.array_contains(
            F.transform(_get_keyword(schema, "enum", _ARRAY_TYPE), _to_canonical_json),
            _to_canonical_json(value),
        ),
        "const": _to_canonical_json(_get_keyword(schema, "const"))
        != _to_canonical_json(value),
        "required": (json_type == "object")
        & (F.array_size(F.array_except(_get_required_properties(schema), keys)) > 0),
        "exclusiveMinimum": (json_type == "number")
        & (number <= _get_keyword(schema, "exclusiveMinimum", "double")),
        "exclusiveMaximum": (json_type == "number")
        & (number >= _get_keyword(schema, "exclusiveMaximum", "double")),
        "multipleOf": (json_type == "number") & (F.coalesce(*remainders) != 0),
        "pattern": (json_type == "string")
        & _has_keyword(schema, "pattern")
        & ~F.rlike(text, pattern).eqNullSafe(True),
        "uniqueItems": _get_keyword(schema, "uniqueItems", "boolean")
        & (F.array_size(distinct_elements) < F.array_size(elements)),
        "$ref": _has_keyword(schema, "$ref") & _resolve_ref(schema, root).isNull(),
    }
    sizes = {
        "number": number,
        "string": F.length(text),
        "array": F.array_size(elements),
        "object": F.array_size(keys),
    }
    for name, (min_keyword, max_keyword) in BOUNDS.items():
        conditions[min_keyword] = (json_type == name) & (
            _get_keyword(schema, min_keyword, "double") > sizes[name]
        )
        conditions[max_keyword] = (json_type == name) & (
            _get_keyword(schema, max_keyword, "double") < sizes[name]
        )
    return conditions


def _get_subschemas(schema: Column, name: str, root: Column) -> Column:
    """Return a keyword's subschemas as an array, which is empty if the keyword is absent."""
    if name in ("allOf", "anyOf", "oneOf"):
        return F.coalesce(
            _get_keyword(schema, name, _ARRAY_TYPE), _typed_empty_array(_ARRAY_TYPE)
        )
    return F.array_compact(
        F.array(
            _resolve_ref(schema, root) if name == "$ref" else _get_keyword(schema, name)
        )
    )


def _resolve_ref(schema: Column, root: Column) -> Column:
    """Resolve a ``$ref`` such as ``#/$defs/Stop`` against ``root``, or return null if it is unresolvable."""
    pointer = F.try_url_decode(
        F.replace(_get_keyword(schema, "$ref", "string"), F.lit("+"), F.lit("%2B"))
    )
    path = F.regexp_replace(
        F.regexp_replace(pointer, "/([^/]+)", '["$1"]'), r'\["(\d{1,9})"\]', "[$1]"
    )
    path = F.replace(
        F.replace(F.overlay(path, F.lit("$"), 1), F.lit("~1"), F.lit("/")),
        F.lit("~0"),
        F.lit("~"),
    )
    return F.try_variant_get(
        root, F.when(pointer.rlike(r'\A#(/[^/"?]+)*\z'), path), "variant"
    )


def _get_prefix_items(schema: Column) -> Column:
    """Return the schemas of an array's leading elements, which drafts before 2020 list under ``items``."""
    return F.coalesce(
        *(_get_keyword(schema, name, _ARRAY_TYPE) for name in ("prefixItems", "items")),
        _typed_empty_array(_ARRAY_TYPE),
    )


def _typed_empty_array(dtype: str) -> Column:
    """Return a typed empty array. An untyped one would use one of the analyzer's limited iterations per level."""
    return F.array().cast(dtype)


def _get_required_properties(schema: Column) -> Column:
    return _get_keyword(schema, "required", "array<string>")


def _to_canonical_json(value: Column) -> Column:
    """Serialise a value as JSON with sorted keys. An integer written with an exponent loses its trailing ``.0``."""
    return F.regexp_replace(F.to_json(value), r"\.0\z", "")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _has_keyword(schema: Column, name: str) -> Column:
    return _get_keyword(schema, name).isNotNull()


def _get_keyword(schema: Column, name: str, dtype: str = "variant") -> Column:
    return F.try_variant_get(schema, f'$["{name}"]', dtype)
