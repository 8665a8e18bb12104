"""Find past loans similar to a new loan, to support underwriting decisions."""

from pyspark.sql import DataFrame

from lendlens.functions.lending import is_labelled
from lendlens.operators.ordering import first_per_group
from lendlens.schema import BEHAVIOUR_COLUMNS as AXES
from lendlens.schema import LABEL
from lendlens.similarity.neighbours import find_nearest_neighbours
from lendlens.similarity.profiles import select_complete_behaviour_features
from lendlens.similarity.tasks import KnnSearch


def find_nearest_past_loans(
    new_loans: DataFrame, past_loans: DataFrame, k: int = 5
) -> DataFrame:
    """Return the exact ``k`` nearest labelled past loans for each new loan.

    Loans with incomplete features are excluded. Duplicate loan ids keep the row that sorts first.
    """
    queries = first_per_group(
        select_complete_behaviour_features(new_loans, "loan_id"), ["loan_id"], AXES
    )
    labelled = select_complete_behaviour_features(
        past_loans.filter(is_labelled()), "loan_id", LABEL
    )
    points = first_per_group(labelled, ["loan_id"], [*AXES, LABEL])
    search = KnnSearch(AXES, query_key=("loan_id",), point_id="past_loan_id", k=k)
    neighbours = find_nearest_neighbours(
        queries, points.withColumnRenamed("loan_id", "past_loan_id"), search
    )
    return neighbours.select("loan_id", "position", "past_loan_id", LABEL, "distance")
