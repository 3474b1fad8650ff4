-- The stored events with their published time and regions, and the publisher's rules that they break.
SELECT
    *,
    replace(strftime(occurred_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        || coalesce(occurred_at_utc_offset, '') AS shown,
    concat_ws(
        ',',
        IF(is_alabama, 'alabama', NULL),
        IF(is_dixie_cohort, 'dixie', NULL),
        IF(is_tornado_cohort, 'tornado', NULL)
    ) AS region_ids,
    list_where(['empty_event_key', 'empty_event_id', 'bad_source_pair', 'surveyed_track'], [
        (event_key != '') IS NOT TRUE,
        (event_id != '') IS NOT TRUE,
        (source_system = MAP {'confirmed': 'ncei_storm_events', 'preliminary': 'iem_lsr'}[record_status]) IS NOT TRUE,
        is_surveyed_track IS DISTINCT FROM false
    ]) AS broken,
    occurred_at IS NOT NULL AND len(broken) = 0 AS publishable
FROM stored_events
