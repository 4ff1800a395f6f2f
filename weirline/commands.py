"""Registry of the jobs exposed by the CLI and their input schemas."""

from weirline import datasets
from weirline.jobs.cells import reading, tabulating, writing
from weirline.jobs.edits import (
    bots,
    delivery,
    editors,
    live,
    pages,
    timing,
    undoing,
    volume,
)
from weirline.jobs.metrics import alarms, alerts, baselines, decode, indexing, rollup
from weirline.jobs.payroll import blending, salaries, stores
from weirline.jobs.products import catalog, compression, events, prices
from weirline.jobs.text import lines, word_counts
from weirline.jobs.topics import consume, positions, progress, rejections, windows
from weirline.jobs.traffic import (
    build_ups,
    changes,
    forecast,
    late_data,
    limits,
    monitoring,
    readings,
    rolling,
    trimming,
    volumes,
)
from weirline.jobs.users import accounts, messages

# Maps the name of a job's DataFrame parameter to the dataset that defines its schema.
INPUTS = {
    "accounts": datasets.USER_ACCOUNTS,
    "cells": datasets.WIDE_CELLS,
    "commits": datasets.OFFSET_COMMITS,
    "edits": datasets.PAGE_EDITS,
    "history": datasets.TRAFFIC_COUNTS,
    "limits": datasets.SENSOR_LIMITS,
    "lines": datasets.TEXT_LINES,
    "messages": datasets.METRIC_MESSAGES,
    "metrics": datasets.METRIC_MESSAGES,
    "products": datasets.PRODUCT_MESSAGES,
    "readings": datasets.TRAFFIC_COUNTS,
    "updates": datasets.EMPLOYEE_UPDATES,
    "users": datasets.USER_MESSAGES,
}
# Inputs that are read in batch mode, even by streaming jobs.
BOUNDED_INPUTS = ("history",)

COMMANDS = (
    word_counts.count_words_so_far,
    word_counts.keep_counting_words,
    word_counts.count_recent_words,
    word_counts.track_frequent_words,
    lines.export_lines,
    lines.tally_lines,
    lines.locate_words,
    live.total_bytes_per_editor,
    live.list_sessions,
    live.track_sessions,
    live.estimate_active_editors,
    live.publish_daily_totals,
    live.count_by_wall_clock,
    volume.total_feed_by_time,
    volume.total_feed_by_count,
    volume.total_channels,
    volume.total_channels_to_date,
    volume.measure_channel_pace,
    pages.replay_page_sizes,
    pages.rank_pages,
    pages.merge_title_spellings,
    pages.pair_people_with_bots,
    undoing.find_undone_edits,
    editors.take_first_edits,
    editors.take_first_edits_per_editor,
    editors.thin_out_bursts,
    editors.follow_extreme_edits,
    editors.report_milestones,
    editors.measure_change_variance,
    editors.group_coeditors,
    timing.compare_clocks,
    timing.find_edits_behind_markers,
    timing.compare_watermark_delays,
    delivery.export_edits,
    delivery.import_edits,
    delivery.archive_edits,
    delivery.route_edits,
    delivery.pass_first_deliveries,
    bots.classify_later_edits,
    bots.classify_edits,
    volumes.count_vehicles,
    volumes.total_vehicles,
    volumes.find_extreme_readings,
    volumes.find_median_readings,
    volumes.report_early_sums,
    volumes.sum_last_arrivals,
    volumes.sum_newest_readings,
    volumes.sum_readings_near_last,
    readings.select_tagged_readings,
    readings.follow_sensor_totals,
    readings.sum_last_readings,
    rolling.follow_sensors,
    trimming.report_from_open_windows,
    build_ups.find_build_ups,
    changes.report_changes,
    limits.label_timeline,
    limits.apply_limits,
    limits.report_breaches,
    late_data.emit_closed_windows,
    late_data.total_timely_readings,
    late_data.total_with_corrections,
    late_data.wait_for_all_gateways,
    late_data.repair_clocks,
    late_data.estimate_delays,
    monitoring.chart_gateway_minutes,
    monitoring.alert_on_silence,
    monitoring.track_sensor_state,
    monitoring.total_watched_readings,
    forecast.forecast_later_readings,
    forecast.forecast_readings,
    salaries.raise_salaries,
    salaries.rank_lowest_salaries,
    salaries.report_shop_totals,
    salaries.store_in_partitions,
    blending.blend_salaries,
    stores.track_shop_totals,
    stores.store_records,
    consume.follow_topic,
    consume.deliver_text,
    consume.deliver_json,
    consume.measure_partitions,
    positions.list_messages_from,
    positions.resume_group,
    positions.measure_lag,
    progress.flag_order_violations,
    progress.measure_progress,
    windows.count_topic_windows,
    rejections.tally_rejections,
    decode.flatten_fields,
    indexing.index_metrics,
    alerts.raise_alerts,
    rollup.roll_up_usage,
    alarms.track_alarms,
    baselines.score_later_samples,
    baselines.score_usage,
    events.store_product_events,
    events.total_by_shop_and_tag,
    events.count_shared_terms,
    prices.keep_latest_prices,
    prices.list_price_periods,
    catalog.maintain_catalog,
    compression.measure_compression,
    accounts.read_users,
    accounts.insert_new_users,
    accounts.merge_users,
    messages.publish_users,
    reading.find_values_with_prefix,
    reading.look_up_accounts,
    reading.read_time_series,
    tabulating.tabulate_cells,
    writing.store_word_counts,
    writing.store_arrivals,
    writing.put_accounts,
    writing.archive_messages,
)
