"""SQL expressions that parse landed responses of the form ``{"output": [record, ...]}`` in the JVM."""

from collections.abc import Iterable

from rotunda.expressions import literal
from rotunda.functions.text import substitute

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_END_SENTINEL = "end_of_the_landed_body"

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_WHOLE_NUMBER = r"(?:0|-?[1-9][0-9]*+)(?![.eE])"
# In valid JSON, captures the text before the next number that is not a plain integer, then that number.
_NEXT_FRACTION = rf'\G((?:"{_STRING_REST}|[^"0-9-]++|{_WHOLE_NUMBER})*+)([0-9.eE+-]++)'


def _parse_json(text: str, schema: str) -> str:
    return f"from_json({text}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"


def _parse_single_object(text: str, *fields: str) -> str:
    """Parse ``text`` into a struct with ``fields``, or null if it is not exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an
    array and followed by a sentinel, which must be parsed as the second and last element.
    """
    schema = f"array<struct<{', '.join([*fields, f'{_END_SENTINEL}:int'])}>>"
    items = _parse_json(f"""concat('[', {text}, ',{{"{_END_SENTINEL}":1}}]')""", schema)
    return f"transform(array({items}), items -> IF(size(items) = 2 AND get(items, 1).{_END_SENTINEL} = 1, items[0], NULL))[0]"


def parse_object(text: str, schema: str) -> str:
    """Parse ``text`` into the struct or map ``schema``, or null if it is not exactly one JSON object."""
    return (
        f"IF({_parse_single_object(text)} IS NULL, NULL, {_parse_json(text, schema)})"
    )


def record_count(body: str) -> str:
    """Count the elements of the ``output`` array: 0 if there is no such array, null if the body is malformed."""

    def output_size(element_type: str) -> str:
        return f"array_size({_parse_single_object(body, f'output:array<{element_type}>')}.output)"

    is_valid = f"{_parse_single_object(body)} IS NOT NULL"
    return f"coalesce({output_size('struct<>')}, IF({is_valid}, coalesce({output_size('string')}, 0), NULL))"


def _parse_output_items(
    body: str, element_type: str, field_name: str = "output"
) -> str:
    """Parse a valid page's items. The result is null if any item does not match ``element_type``."""
    return f"""{_parse_json(f"concat('[', {body}, ']')", f'array<struct<{field_name}:array<{element_type}>>>')}[0].{field_name}"""


def _records(body: str, element_type: str) -> str:
    """Parse a page's records, falling back to per-item parsing only if a non-object item nulls the typed result.

    When read as strings, an object and a string containing that object's JSON are indistinguishable.
    A copy of the page with a marker letter prefixed to every string tells them apart.
    """
    marked_items = _parse_output_items(
        substitute(body, f'"({_STRING_REST})', '"x$1'), "string", "xoutput"
    )
    parse_if_object = f"(item, mark) -> IF(startswith(mark, '{{'), {_parse_json('item', element_type)}, NULL)"
    return f"coalesce({_parse_output_items(body, element_type)}, zip_with({_parse_output_items(body, 'string')}, {marked_items}, {parse_if_object}))"


def records_as_structs(body: str, fields: Iterable[str]) -> str:
    """Parse a valid page's records into structs with ``fields`` as strings. Non-object items become null.

    Numbers keep their exact JSON text. Non-integers are quoted first, as the parser would round them to doubles.
    """
    quoted_body = substitute(body, _NEXT_FRACTION, '$1"$2"')
    return _records(
        quoted_body, f"struct<{', '.join(f'`{name}`:string' for name in fields)}>"
    )


def records_as_maps(body: str) -> str:
    """Parse a valid page's records into string maps of all their fields. Non-object items become null."""
    return _records(substitute(body, _NEXT_FRACTION, '$1"$2"'), "map<string,string>")
