"""Job registry, keyed by name. Each job takes a SparkSession as its first argument and returns a DataFrame."""

from storemetrics.alerts.checks import (
    alert_digests,
    alert_incidents,
    daily_alert_check,
    rule_alerts,
)
from storemetrics.alerts.city_anomalies import city_kpi_anomalies
from storemetrics.alerts.follow_up import alert_follow_up, check_loaded_days
from storemetrics.customers.attribution import order_view_attribution
from storemetrics.customers.sessions import browsing_sessions
from storemetrics.customers.value import customer_value
from storemetrics.dashboards.ad_hoc import shop_sql
from storemetrics.dashboards.cities import city_revenue, weekly_city_stats
from storemetrics.dashboards.estimates import (
    approx_active_users,
    approx_brand_reach,
    approx_most_viewed_products,
    approx_order_value_quantiles,
)
from storemetrics.dashboards.kpi_table import kpi_table_upsert
from storemetrics.dashboards.kpis import (
    catalogue_daily_kpis,
    city_daily_kpis,
    daily_kpis,
)
from storemetrics.dashboards.popularity import (
    brand_popularity,
    category_popularity,
    product_revenue_shares,
    top_products_by_category,
)
from storemetrics.dashboards.publishing import publish_store
from storemetrics.dashboards.refresh import dashboard_refresh
from storemetrics.dashboards.revenue_changes import revenue_change_drivers
from storemetrics.dashboards.sales import (
    conversion_trend,
    revenue_drilldown,
    sales_trend,
)
from storemetrics.dashboards.users import (
    active_users,
    all_activity,
    cohort_retention,
    wau_breakdown,
)
from storemetrics.loading.daily_run import scheduled_daily_run
from storemetrics.loading.database import (
    database_export,
    database_import,
    database_mirror,
)
from storemetrics.loading.dimensions import (
    load_dimensions,
    merge_customer_updates,
    resolve_product_keys,
)
from storemetrics.loading.erasure import erase_customers
from storemetrics.loading.facts import append_views, load_daily_facts, load_orders
from storemetrics.loading.history import remove_replayed_views, store_facts_by_day
from storemetrics.loading.maintenance import compact_store, stored_table
from storemetrics.loading.repair import repair_and_restate
from storemetrics.models.anomalies import learned_kpi_anomalies
from storemetrics.models.categories import product_category_prediction
from storemetrics.models.forecast import kpi_forecast, kpi_outlook
from storemetrics.models.propensity import purchase_propensity
from storemetrics.models.recommendations import product_recommendations
from storemetrics.models.segments import customer_segments
from storemetrics.products.baskets import (
    frequent_product_sets,
    products_bought_together,
)
from storemetrics.products.browse_rank import product_browse_rank
from storemetrics.products.conversion import product_viewer_conversion
from storemetrics.products.prices import product_price_history
from storemetrics.quality.audits import (
    priced_order_lines,
    revenue_reconciliation,
    revenue_restatement,
    store_constraint_audit,
    store_reference_audit,
)
from storemetrics.quality.duplicates import duplicate_customer_groups, replayed_orders
from storemetrics.quality.feed_checks import (
    check_foreign_keys,
    check_required_values,
    check_unique_values,
    check_value_limits,
    late_arrivals,
)
from storemetrics.reports.archive import (
    fetch_document,
    fetch_report,
    list_reports,
    render_reports,
)
from storemetrics.reports.weekly import (
    report_documents,
    rolling_report_summary,
    weekly_report,
    weekly_report_backfill,
    weekly_report_text,
)
from storemetrics.sampling.draws import (
    assign_weighted_groups,
    sample_active_customer_days,
    sample_customers,
    sample_products_per_customer,
    seeded_random_columns,
)
from storemetrics.streaming.active_users import stream_active_users
from storemetrics.streaming.closing_days import stream_alerts, stream_daily_kpis
from storemetrics.streaming.dashboards import stream_category_views, stream_city_revenue
from storemetrics.streaming.facts import stream_load_facts
from storemetrics.streaming.intraday import stream_hourly_kpis
from storemetrics.streaming.reports import stream_weekly_reports

JOBS = {
    job.__name__: job
    for job in (
        # loading
        scheduled_daily_run,
        database_export,
        database_import,
        database_mirror,
        load_dimensions,
        resolve_product_keys,
        merge_customer_updates,
        append_views,
        load_orders,
        load_daily_facts,
        store_facts_by_day,
        remove_replayed_views,
        repair_and_restate,
        erase_customers,
        stored_table,
        compact_store,
        # quality
        store_reference_audit,
        store_constraint_audit,
        priced_order_lines,
        revenue_reconciliation,
        revenue_restatement,
        replayed_orders,
        duplicate_customer_groups,
        check_required_values,
        check_foreign_keys,
        check_value_limits,
        check_unique_values,
        late_arrivals,
        # dashboards
        shop_sql,
        city_revenue,
        weekly_city_stats,
        approx_active_users,
        approx_brand_reach,
        approx_order_value_quantiles,
        approx_most_viewed_products,
        kpi_table_upsert,
        daily_kpis,
        city_daily_kpis,
        catalogue_daily_kpis,
        category_popularity,
        brand_popularity,
        top_products_by_category,
        product_revenue_shares,
        dashboard_refresh,
        publish_store,
        sales_trend,
        conversion_trend,
        revenue_drilldown,
        revenue_change_drivers,
        all_activity,
        active_users,
        wau_breakdown,
        cohort_retention,
        # alerts
        daily_alert_check,
        alert_follow_up,
        check_loaded_days,
        rule_alerts,
        alert_digests,
        alert_incidents,
        city_kpi_anomalies,
        # reports
        list_reports,
        fetch_report,
        weekly_report,
        weekly_report_text,
        weekly_report_backfill,
        report_documents,
        render_reports,
        fetch_document,
        rolling_report_summary,
        # customers
        order_view_attribution,
        browsing_sessions,
        customer_value,
        # products
        products_bought_together,
        frequent_product_sets,
        product_browse_rank,
        product_viewer_conversion,
        product_price_history,
        # streaming
        stream_active_users,
        stream_daily_kpis,
        stream_alerts,
        stream_category_views,
        stream_city_revenue,
        stream_load_facts,
        stream_hourly_kpis,
        stream_weekly_reports,
        # models
        learned_kpi_anomalies,
        product_category_prediction,
        kpi_forecast,
        kpi_outlook,
        purchase_propensity,
        product_recommendations,
        customer_segments,
        # sampling
        sample_customers,
        sample_products_per_customer,
        sample_active_customer_days,
        assign_weighted_groups,
        seeded_random_columns,
    )
}
