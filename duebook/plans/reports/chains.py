"""Group contracts that refinance the same debt into chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.charges import has_type, is_unpaid
from duebook.functions.money import total
from duebook.operators.components import connected_components
from duebook.operators.skew import lookup_join
from duebook.rules import DEFAULT_RULES, Rules
from duebook.sources.scratch import materialize, scratch_scope


def refinancing_chains(
    contracts: DataFrame, charges: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each contract to a chain: a connected component of contracts linked by shared codes.

    `chain_id` is the chain's lowest contract ID and `chain_principal` its total unpaid principal.
    """
    contract_codes = (
        contracts.where(F.isnotnull("applyid")).select("applyid", "applycd").distinct()
    )
    with scratch_scope(contracts.sparkSession) as persist_result:
        contract_codes = materialize(contract_codes, "codes")
        nodes = contract_codes.select(F.col("applyid").alias("node")).distinct()
        components = connected_components(nodes, _build_edges(contract_codes))
        members = persist_result(
            components.withColumnRenamed("node", "applyid"), "chain-members"
        )

    unpaid = (
        charges.where(is_unpaid() & has_type(rules.capital))
        .groupBy("applyid")
        .agg(total("amount").alias("principal"))
    )
    chains = (
        members.join(unpaid, "applyid", "left")
        .groupBy("component")
        .agg(
            F.min("applyid").alias("chain_id"),
            F.count("*").alias("chain_size"),
            total("principal").alias("chain_principal"),
        )
    )
    joined = lookup_join(members, chains, ["component"], "inner", spread_by=["applyid"])
    return joined.drop("component")


def _build_edges(contract_codes: DataFrame) -> DataFrame:
    """Connect all contracts that share a code by linking each to the lowest ID with that code."""
    with_code = contract_codes.where(F.col("applycd") != "")
    min_ids = with_code.groupBy("applycd").agg(F.min("applyid").alias("left"))
    edges = lookup_join(with_code, min_ids, ["applycd"], "inner", spread_by=["applyid"])
    return edges.select("left", F.col("applyid").alias("right"))
