"""The table dependency graph, from raw sources to marts."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from funnelmart import schemas
from funnelmart.functions.phones import phone_key
from funnelmart.operators import (
    attribution,
    checks,
    cleaning,
    customers,
    funnel,
    journeys,
    offers,
    purchases,
)
from funnelmart.operators.backfill import backfill_phones, match_names
from funnelmart.operators.classify import classify_products
from funnelmart.operators.frames import derive, project, union_all
from funnelmart.operators.skew import (
    SALT_COLUMN,
    detect_hot_keys,
    replicate_lookup_by_salt,
    add_salt,
    remove_salt,
)
from funnelmart.session import (
    estimate_bucket_count,
    checkpoint,
    run_concurrently,
    fits_one_task,
    save,
    save_bucketed,
)
from funnelmart.settings import Settings
from funnelmart.sources.tables import Sources

MARTS = (
    "customer_dim",
    "entry_offer_funnel",
    "daily_facts",
    "funnel_daily",
    "channel_efficiency",
    "kpi",
)
LINE_COLUMNS = (
    "row_seq",
    "invoice_id",
    "invoice_date",
    "phone",
    "customer_code",
    "sku",
    "item_name",
    "is_first_line",
    "revenue",
)


class FunnelModel:
    """Exposes the model's tables as attributes. Each is planned lazily and reads only the sources it needs.

    With ``backfill``, missing lead phones are first filled in from chat contacts with a matching name.
    """

    def __init__(self, sources: Sources, settings: Settings, backfill: bool = False):
        self.sources = sources
        self.settings = settings
        self.backfill = backfill

    @cached_property
    def typed_leads(self) -> DataFrame:
        """The parsed leads as entered by sellers, before any backfill."""
        return cleaning.parse_leads(self.sources[schemas.LEADS], self.settings)

    @cached_property
    def contacts(self) -> DataFrame:
        return cleaning.clean_contacts(self.sources[schemas.CONTACTS])

    @cached_property
    def name_matches(self) -> DataFrame:
        return match_names(self.typed_leads, self.contacts)

    @cached_property
    def leads(self) -> DataFrame:
        return (
            backfill_phones(self.typed_leads, self.name_matches)
            if self.backfill
            else self.typed_leads
        )

    @cached_property
    def dated_lines(self) -> DataFrame:
        """Invoice lines with only the invoice date added, for queries that do not need revenue."""
        return cleaning.dated_lines(self.sources[schemas.INVOICE_LINES], self.settings)

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.clean_invoice_lines(
            self.sources[schemas.INVOICE_LINES], self.settings
        )

    @cached_property
    def costs(self) -> DataFrame:
        return cleaning.clean_ad_costs(self.sources[schemas.AD_COSTS])

    @cached_property
    def contact_history(self) -> DataFrame:
        return journeys.contact_history(
            self.leads, self.sources[schemas.APPOINTMENTS], self.settings
        )

    @cached_property
    def purchase_history(self) -> DataFrame:
        return purchases.purchase_history(self.lines, self.settings)

    @cached_property
    def offer_history(self) -> DataFrame:
        return purchases.offer_history(self.lines, self.settings)

    @cached_property
    def people(self) -> DataFrame:
        return self._people(self.purchase_history)

    @cached_property
    def people_with_offers(self) -> DataFrame:
        """``people`` enriched with entry offer outcomes, at the cost of one extra shuffle."""
        return self._people(self.offer_history)

    @cached_property
    def sales(self) -> DataFrame:
        return journeys.attribute_sales_to_channels(
            self.lines, self.contact_history, self.settings
        )

    @cached_property
    def master(self) -> DataFrame:
        return journeys.build_master(self.people, self.lines, self.settings)

    @cached_property
    def labelled_master(self) -> DataFrame:
        return classify_products(self.master, self.settings.rules)

    @cached_property
    def customer_dim(self) -> DataFrame:
        return customers.customer_dim(self.people, self.settings)

    @cached_property
    def entry_offer_funnel(self) -> DataFrame:
        return offers.entry_offer_funnel(self.offer_history)

    @cached_property
    def daily_facts(self) -> DataFrame:
        return funnel.daily_facts(self.people, self.sales)

    @cached_property
    def funnel_daily(self) -> DataFrame:
        return funnel.funnel_daily(self.daily_facts)

    @cached_property
    def channel_efficiency(self) -> DataFrame:
        return attribution.channel_efficiency(self.people, self.costs)

    @cached_property
    def kpi(self) -> DataFrame:
        return attribution.kpi_scorecard(self.people_with_offers, self.costs)

    @cached_property
    def summary(self) -> DataFrame:
        window_lines = self.dated_lines.filter(
            cleaning.in_window("invoice_date", self.settings)
        )
        return funnel.build_run_summary(self.people_with_offers, window_lines)

    def quality_report(
        self,
        baseline: checks.QualityBaseline | None = None,
        master_checks: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Run all data quality checks and return one row per check, with status OK, WARN or FAIL.

        A job that writes the master table passes its own ``master_checks`` to avoid recomputing it for validation.
        """
        master_checks = master_checks or (
            lambda: checks.check_master(self.master, self.lines, self.settings)
        )
        leads = self.leads
        lines = self.lines
        people = self.people
        aliases = self.sources[schemas.SOURCE_ALIASES]
        check_results = self._side_by_side(
            lambda: checkpoint(
                checks.check_sources(leads, lines, aliases, self.settings, baseline)
            ),
            lambda: checkpoint(master_checks()),
            lambda: checkpoint(checks.check_ad_costs(people, self.costs)),
        )
        return union_all(*check_results)

    def share_lines(self, details: bool = True) -> "FunnelModel":
        """Materialize the cleaned invoice lines for reuse. Without ``details``, the item and code columns are null."""
        lines = project(self.lines, *LINE_COLUMNS, "is_first_phoneless")
        if not details:
            lines = derive(
                lines, **dict.fromkeys(journeys.LINE_DETAIL_COLUMNS, "string(NULL)")
            )
        self.lines = self.dated_lines = save(lines)
        return self

    def share_work(self, with_master: bool = True) -> "FunnelModel":
        """Materialize ``lines`` and ``people`` for reuse. Call this first in a job that reads many tables.

        A job that needs neither the master table nor the quality report can disable ``with_master`` to prune the
        columns that only those use. Unless they fit in one task, both tables are bucketed by phone, so ``master`` and
        ``sales`` join them without a shuffle. ``with_master`` also materializes the leads, which the report rereads.
        """
        if self.backfill:
            self.name_matches = checkpoint(self.name_matches)
        if with_master:
            self.leads = save(self.leads)
        unused_columns = (
            ()
            if with_master
            else (
                "lead_seq",
                "first_line",
                *set(journeys.LEAD_DETAIL_COLUMNS) - {"source"},
            )
        )
        if fits_one_task(self.lines):
            people = save(self.share_lines().people_with_offers.drop(*unused_columns))
        else:
            people = self._share_by_phone(unused_columns)
        self.people = self.people_with_offers = self.offer_history = people
        self.contact_history = people.filter("chats IS NOT NULL")
        return self

    def marts(self) -> dict[str, DataFrame]:
        """Return the six dashboard marts by name, ready to be written."""
        self.customer_dim, self.daily_facts, self.channel_efficiency, self.kpi = (
            self._side_by_side(
                lambda: self.customer_dim,
                lambda: checkpoint(self.daily_facts),
                lambda: checkpoint(self.channel_efficiency),
                lambda: checkpoint(self.kpi),
            )
        )
        return {name: getattr(self, name) for name in MARTS}

    def _share_by_phone(self, unused_columns: Sequence[str]) -> DataFrame:
        """Bucket ``lines`` and ``people`` by phone and salt, spreading hot keys and non-joining rows to avoid skew."""
        is_joinable = (
            f"phone IS NOT NULL AND {cleaning.in_window('invoice_date', self.settings)}"
        )

        def get_joinable_lines(raw: DataFrame) -> DataFrame:
            return derive(
                cleaning.dated_lines(raw, self.settings), phone=phone_key("phone_raw")
            ).filter(is_joinable)

        hot_keys = detect_hot_keys(
            self.sources[schemas.INVOICE_LINES], "phone", get_joinable_lines
        )
        bucket_spec = (estimate_bucket_count(self.dated_lines), "phone", SALT_COLUMN)

        lines = add_salt(
            project(self.lines, *LINE_COLUMNS, "is_first_phoneless"), "phone", hot_keys
        )
        lines = save_bucketed(
            derive(lines, _salt=f"IF({is_joinable}, _salt, hash(row_seq))"),
            *bucket_spec,
        )
        self.lines = self.dated_lines = remove_salt(lines)
        self.offer_history = purchases.offer_history(lines, self.settings)

        people = replicate_lookup_by_salt(
            self.people_with_offers.drop(*unused_columns), "phone", hot_keys
        )
        people = save_bucketed(
            derive(people, _salt="IF(phone IS NULL, hash(*), _salt)"), *bucket_spec
        )
        self.sales = journeys.attribute_sales_to_channels(
            lines, people.filter("chats IS NOT NULL"), self.settings
        )
        if not unused_columns:
            self.master = journeys.build_master(people, lines, self.settings)
        return remove_salt(people)

    def _side_by_side(self, *steps: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_concurrently(self.sources.spark, steps)

    def _people(self, history: DataFrame) -> DataFrame:
        return journeys.build_people(
            self.contact_history,
            history,
            journeys.get_leads_without_phone(self.leads, self.settings),
        )
