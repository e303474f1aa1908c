"""Column-level parsing and cleaning rules.

Each function takes column names or SQL expressions and returns a SQL expression that uses only
built-in functions, for ``selectExpr``, ``where`` or :func:`rotunda.expressions.with_columns`. None
of them raises on invalid input or depends on the session time zone. Where possible they reference
their argument only once, so nesting them does not cause repeated evaluation.
"""
