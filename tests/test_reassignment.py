"""Tests for subscriber reassignment. Many proposals are valid, so these check invariants, not exact output."""

from sunledger.plans.network.allocation import reassign_subscribers
from tests.sample_tables import make_edge_case_tables
from tests.support import run_crosscheck, collect_sorted_rows, run_sql, write_source


def test_reassignment_satisfies_invariants(setting):
    session, source = setting
    proposal = (
        reassign_subscribers(session, source)
        .toPandas()
        .set_index("id_beneficiario")
        .sort_index()
    )
    links = run_crosscheck(source, "quota_links").dropna().sort_values("id_tbl_usina")
    home_links = links.groupby("id_beneficiario").first()
    assert proposal.home_plant.equals(
        home_links.id_tbl_usina
    ) and proposal.quota_kwh.equals(home_links.quota_kwh)

    plants = run_sql(source, "FROM plants").to_pandas().set_index("id_tbl_usina")
    utility = plants.tbl_concessionaria_id_concessionaria
    capacity = (
        run_crosscheck(source, "plant_subscription_load")
        .set_index("id_tbl_usina")
        .capacity_kwh.fillna(0)
        .clip(0)
    )
    assigned = proposal.dropna()
    unassigned = proposal[proposal.new_plant.isna()]
    unchanged = proposal.query("new_plant == home_plant")
    displaced = proposal.query("new_plant != home_plant")
    assert len(unchanged) and len(unassigned) and len(displaced) > len(unassigned)

    def get_free_capacity(subscribers):
        return capacity.sub(
            subscribers.groupby("new_plant").quota_kwh.sum(), fill_value=0
        )

    assert (assigned.new_plant.map(utility) == assigned.home_plant.map(utility)).all()
    assert (get_free_capacity(assigned) >= 0).all()
    assert (
        displaced.quota_kwh > displaced.home_plant.map(get_free_capacity(unchanged))
    ).all()
    assert (
        unassigned.quota_kwh
        > unassigned.home_plant.map(utility).map(
            get_free_capacity(assigned).groupby(utility).max()
        )
    ).all()


def test_reassignment_is_independent_of_row_order(
    spark, strained, odd_source, tmp_path
):
    reordered = write_source(
        tmp_path, {name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    assert collect_sorted_rows(
        reassign_subscribers(strained, reordered)
    ) == collect_sorted_rows(reassign_subscribers(spark, odd_source))
