"""Predict which snapshot rows will disagree with the carrier's record, before that record arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, length, upper

from rollcall.functions.conditions import any_of
from rollcall.functions.text import is_blank
from rollcall.model import SNAPSHOT_WIDTHS
from rollcall.plans.comparison import is_discrepant
from rollcall.plans.learning.classifier import Classifier, fit_classifier
from rollcall.plans.learning.history import get_training_pairs
from rollcall.run import Month


def _build_features() -> dict[str, Column]:
    """Build the risk features. Data quality varies by carrier, and all carriers mishandle missing or unusual values."""
    name_cols = ("first_na", "last_na")
    mandatory_cols = [*name_cols, "subscr_ssn_num", "birth_dt", "cov_str_dt"]
    return {
        "carrier": upper("snap.carrier_name"),
        "lacks_mandatory": any_of(
            is_blank(col(f"snap.{name}").cast("string")) for name in mandatory_cols
        ),
        "lacks_ssn": is_blank("snap.mbr_ssn_num"),
        "lacks_claim": is_blank("snap.claim_num"),
        "lacks_phone": col("snap.phone_num").isNull(),
        "lacks_email": is_blank("snap.email"),
        "known_sex": col("snap.sex_cd").isin("F", "M"),
        "open_ended": col("snap.cov_end_dt").isNull(),
        "extended": col("snap.extnd_cov_end_dt").isNotNull(),
        "accented_name": concat_ws("", *(f"snap.{name}" for name in name_cols)).rlike(
            r"[^\p{ASCII}]"
        ),
        "clipped_name": any_of(
            length(f"snap.{name}") >= SNAPSHOT_WIDTHS[name] for name in name_cols
        ),
        "mail_goes_home": col("snap.adr_str_1").eqNullSafe(col("snap.home_adr_str_1")),
    }


def fit_risk_model(feed: DataFrame, snapshot: DataFrame, month: Month) -> Classifier:
    """Train on the months before ``month`` to predict which snapshot rows end up in a discrepant pair."""
    features = _build_features()
    training_df = get_training_pairs(feed, snapshot, month).withColumns(
        {**features, "discrepant": is_discrepant()}
    )
    return fit_classifier(training_df, list(features), "discrepant")


def discrepancy_risks(model: Classifier, snapshot: DataFrame) -> DataFrame:
    """Return each snapshot row's seq_num and its ``risk`` score from 0 to 1."""
    features_df = snapshot.alias("snap").select(
        "seq_num", *(value.alias(name) for name, value in _build_features().items())
    )
    return features_df.select("seq_num", model.probability().alias("risk"))
