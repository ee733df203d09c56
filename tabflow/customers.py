"""Feature spec for the travel customer table, the default dataset for jobs and queries."""

from tabflow.schema import FeatureSpec

# The label, the 18 features grouped by type, and their column order in the customer files.
CUSTOMER_SPEC = FeatureSpec(
    label="prod_taken",
    numeric=(
        "age",
        "number_of_person_visiting",
        "preferred_property_star",
        "number_of_trips",
        "monthly_income",
        "pitch_satisfaction_score",
        "number_of_followups",
        "duration_of_pitch",
        "number_of_children_visiting",
        "passport",
        "own_car",
    ),
    categorical=(
        "type_of_contact",
        "city_tier",
        "occupation",
        "gender",
        "marital_status",
        "designation",
        "product_pitched",
    ),
    identifier="customer_id",
    stray=("row_index",),
    stored_order=(
        "age",
        "type_of_contact",
        "city_tier",
        "occupation",
        "gender",
        "number_of_person_visiting",
        "preferred_property_star",
        "marital_status",
        "number_of_trips",
        "passport",
        "own_car",
        "number_of_children_visiting",
        "designation",
        "monthly_income",
        "pitch_satisfaction_score",
        "product_pitched",
        "number_of_followups",
        "duration_of_pitch",
    ),
)

# Display prefixes for feature values on the scoring form, e.g. city tier 2 is shown as "Tier 2".
CHOICE_PREFIXES = {"city_tier": "Tier "}
