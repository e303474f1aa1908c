"""Compare manual research with encyclopedia data to build a worklist for the researcher."""

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns
from rotunda.functions.places import first_gazetteer_match
from rotunda.plans.people.biography import read_matches
from rotunda.plans.people.research import read_research
from rotunda.settings import Settings

# Gender and religion are deliberately excluded: their text heuristics are too unreliable to justify a stored value.
COMPARED_FIELDS = ("birth_year", "birthplace", "wikipedia_url")


def crosscheck(research: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``researched`` and ``found`` values with a ``verdict`` for each legislator and field.

    The verdict is ``agree``, ``conflict``, ``fillable`` (page value only), ``unconfirmed`` (research value
    only) or ``unknown``. Only verified pages are used, and birthplaces are compared by state.
    """
    pages = matches.selectExpr(
        "id AS legislator_id",
        "full_name",
        *(
            f"IF(outcome = 'verified', {name}, NULL) AS found_{name}"
            for name in COMPARED_FIELDS
        ),
    )
    field_structs_sql = ", ".join(
        f"struct('{name}' AS field_name, string({name}) AS researched, string(found_{name}) AS found)"
        for name in COMPARED_FIELDS
    )
    value_pairs = pages.join(research, "legislator_id", "left").selectExpr(
        "legislator_id", "full_name", f"inline(array({field_structs_sql}))"
    )
    return with_columns(
        value_pairs,
        verdict=f"""CASE
        WHEN researched IS NULL THEN IF(found IS NULL, 'unknown', 'fillable')
        WHEN found IS NULL THEN 'unconfirmed'
        WHEN found = researched OR field_name = 'birthplace' AND found = {first_gazetteer_match("researched")} THEN 'agree'
        ELSE 'conflict' END""",
    )


@job
def research_biography_crosscheck(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report where manual research agrees with, conflicts with or could be filled from the encyclopedia."""
    return crosscheck(
        read_research(spark, data_dir), read_matches(spark, data_dir, settings)
    )
