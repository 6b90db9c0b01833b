"""Grouping of plants and subscribers into connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.texts import tax_id
from sunledger.operators.cleaning import key_installations
from sunledger.operators.components import label_components
from sunledger.operators.enrich import attach_plants
from sunledger.operators.skew import with_group_aggregates
from sunledger.sources.tables import Source, load_table, load_tables
from sunledger.sources.workspace import stage


def plant_sharing_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group plants connected by shared subscribers. Their credits can only be reconciled as a group.

    Each of a subscriber's plants gets an edge to the one with the lowest id, giving the same components as all pairs.
    """
    tables = load_tables(spark, source, "beneficiaries", "plant_links", "plants")
    subscriber_plants = attach_plants(
        tables.beneficiaries, tables.plant_links, tables.plants
    )
    links = subscriber_plants.select("id_beneficiario", "id_tbl_usina").distinct()
    links = stage(
        with_group_aggregates(
            links, "id_beneficiario", lowest_plant=F.min("id_tbl_usina")
        )
    )
    counts = (
        links.where("id_tbl_usina = lowest_plant")
        .groupBy("id_tbl_usina")
        .agg(F.expr("count(*) AS subscribers"))
    )

    plants = (
        tables.plants.select("id_tbl_usina")
        .join(counts, "id_tbl_usina", "left")
        .fillna(0, ["subscribers"])
    )
    return with_group_aggregates(
        label_components(
            plants, "id_tbl_usina", links.select("id_tbl_usina", "lowest_plant")
        ),
        "component",
        group_id=F.min("id_tbl_usina"),
        group_plants=F.count("*"),
        group_subscribers=F.sum("subscribers"),
    ).drop("component", "subscribers")


def subscriber_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve subscriber records into accounts by shared tax ids and shared installations.

    Records with the same tax id are merged into one vertex first. Only installations shared by several holders
    remain as edges, which keeps the graph much smaller than the subscriber table.
    """
    records = (
        key_installations(load_table(spark, "beneficiaries", source)).withColumns(
            {
                "tax_id": tax_id("cpf_cnpj_beneficiario"),
                "instalacao": F.expr("nullif(instalacao, '')"),
            }
        )
        # Nulls must not link records, so each gets a unique placeholder that cannot collide with a real key.
        .selectExpr(
            "id_beneficiario",
            "tax_id IS NOT NULL AS has_tax_id",
            "instalacao IS NOT NULL AS has_installation",
            "coalesce(tax_id, concat('#', id_beneficiario)) AS tax_key",
            "coalesce(instalacao, concat('#', id_beneficiario)) AS installation_key",
        )
    )
    records = with_group_aggregates(records, "tax_key", holder=F.min("id_beneficiario"))
    records = with_group_aggregates(
        records,
        "installation_key",
        peer=F.min("holder"),
        first=F.min("id_beneficiario"),
    )
    records = stage(records.drop("tax_key", "installation_key"))
    return with_group_aggregates(
        label_components(records, "holder", records.select("holder", "peer")),
        "component",
        group_id=F.min("id_beneficiario"),
        group_subscribers=F.count("*"),
        group_tax_ids=F.count_if(F.expr("has_tax_id AND id_beneficiario = holder")),
        group_installations=F.count_if(
            F.expr("has_installation AND id_beneficiario = first")
        ),
    ).select(
        "id_beneficiario",
        "group_id",
        "group_subscribers",
        "group_tax_ids",
        "group_installations",
    )
