"""Team site lookups. Rows without a site mapping belong to the default site, whose id is null."""

from pyspark.sql import DataFrame

from rosterspark.model import PERSON
from rosterspark.operators.keyed import join_on, latest_by_key


def with_service_site(services: DataFrame, draft_sites: DataFrame) -> DataFrame:
    """Add the ``site_id`` of each service's draft."""
    return services.join(draft_sites.select("draft_id", "site_id"), "draft_id", "left")


def with_person_site(df: DataFrame, member_sites: DataFrame) -> DataFrame:
    """Add the ``site_id`` from each person's latest ``member_sites`` record."""
    latest_sites = latest_by_key(member_sites, PERSON, ["listing_id"]).select(
        *PERSON, "site_id"
    )
    return join_on(df, latest_sites, PERSON, "left")
