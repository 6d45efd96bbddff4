"""Predicting flat counts of buildings whose XML record states none.

Features per building, all derived with DataFrame joins and aggregations:

- the counts kept in the flat-count table for the building's addresses from earlier runs
  (median, maximum, how many), the strongest signal since buildings rarely change;
- the number of address points linking to the building;
- the municipality's median count among training buildings;
- whether its addresses carry a number within the street, an evidence number, a city district.

A gradient-boosted tree ensemble with absolute loss (Spark ML, distributed training) learns from
the buildings that state a count. Buildings whose code is divisible by five are held out of
training so the model's error can be measured on buildings it never saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresnik.operators.flats import NO_BUILDING, last_per_key
from adresnik.sources.xml_records import BUILDING, municipality_of_file

FEATURES = [
    "prior_median",
    "prior_max",
    "prior_n",
    "n_addresses",
    "municipality_median",
    "with_street_number",
    "with_evidence_number",
    "in_district",
]
HOLDOUT_MODULUS = 5


def building_features(ids: DataFrame, links: DataFrame, buildings: DataFrame, flats: DataFrame, addresses: DataFrame):
    """(objekt_kod, obec_kod, pocet_bytu or NULL, feature columns...) for every linked building record."""
    codes = (
        ids.filter(F.col("element") == F.lit(BUILDING))
        .groupBy(F.col("code").alias("objekt_kod"))
        .agg(F.max(F.struct("file_name", "record_no")).getField("file_name").alias("file_name"))
        .select("objekt_kod", municipality_of_file(F.col("file_name")).alias("obec_kod"))
    )
    labels = last_per_key(buildings, "objekt_kod", ["pocet_bytu"]).select("objekt_kod", "pocet_bytu")
    last_link = last_per_key(links, "adresa_kod", ["objekt_kod"]).filter(F.col("objekt_kod") != NO_BUILDING)
    address_facts = addresses.select(
        "adresa_kod",
        (F.col("cislo_orientacni") > 0).cast("int").alias("so"),
        (F.col("typ_so") == F.lit("č.ev.")).cast("int").alias("ev"),
        (F.col("momc_kod") > 0).cast("int").alias("md"),
    )
    prior = flats.select(F.col("adresa_kod").cast("long").alias("_a"), F.col("pocet_bytu").alias("_prior"))
    per_link = last_link.join(address_facts, "adresa_kod", "left").join(
        prior, F.col("adresa_kod").cast("long") == F.col("_a"), "left"
    )
    per_building = per_link.groupBy("objekt_kod").agg(
        F.count_distinct("adresa_kod").alias("n_addresses"),
        F.percentile_approx("_prior", 0.5, 1000).alias("prior_median"),
        F.max("_prior").alias("prior_max"),
        F.count("_prior").alias("prior_n"),
        F.max("so").alias("with_street_number"),
        F.max("ev").alias("with_evidence_number"),
        F.max("md").alias("in_district"),
    )
    return codes.join(per_building, "objekt_kod").join(labels, "objekt_kod", "left")


def _prepared(features: DataFrame, municipality_medians: DataFrame) -> DataFrame:
    filled = features.join(municipality_medians, "obec_kod", "left")
    return filled.select(
        "objekt_kod",
        "obec_kod",
        "pocet_bytu",
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in FEATURES],
    )


def municipality_medians(train: DataFrame) -> DataFrame:
    return train.groupBy("obec_kod").agg(F.percentile_approx("pocet_bytu", 0.5, 1000).alias("municipality_median"))


def fit_flat_model(train: DataFrame, seed: int = 7):
    """Fit the model on labelled buildings; returns (model, municipality medians)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    medians = municipality_medians(train)
    data = _prepared(train, medians).withColumn("label", F.col("pocet_bytu").cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTRegressor(lossType="absolute", maxIter=40, maxDepth=5, stepSize=0.2, seed=seed),
        ]
    )
    return pipeline.fit(data), medians


def predict_flats(model, medians: DataFrame, features: DataFrame) -> DataFrame:
    scored = model.transform(_prepared(features, medians))
    whole = F.least(F.greatest(F.round(F.col("prediction")), F.lit(0.0)), F.lit(32767.0))
    return scored.select("objekt_kod", "obec_kod", "pocet_bytu", whole.cast("smallint").alias("pocet_bytu_pred"))


def split_labelled(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    labelled = features.filter(F.col("pocet_bytu").isNotNull())
    held = F.pmod(F.col("objekt_kod"), F.lit(HOLDOUT_MODULUS)) == 0
    return labelled.filter(~held), labelled.filter(held)


def impute_missing_flat_counts(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predictions for buildings without a count, holdout evaluation rows)."""
    train, holdout = split_labelled(features)
    train = train.persist()
    model, medians = fit_flat_model(train)
    medians = medians.checkpoint(eager=True)
    train.unpersist()
    targets = features.filter(F.col("pocet_bytu").isNull())
    predictions = predict_flats(model, medians, targets).select("objekt_kod", "pocet_bytu_pred")
    evaluation = predict_flats(model, medians, holdout).join(
        medians, "obec_kod", "left"
    ).select("objekt_kod", "pocet_bytu", "pocet_bytu_pred", F.col("municipality_median").alias("baseline"))
    return predictions, evaluation
