-- needs: enriched_location_master
-- Context paragraph and short risk summary per county.
WITH t AS (
  SELECT *, [x.event_type FOR x IN top_damage_event_types] AS types FROM enriched_location_master
)
SELECT county_fips, county_name, state, current_severe_threats,
       'County: ' || county_name || ', ' || state || '. Historical Profile: ' || total_historical_events
         || ' total events recorded, causing $' || total_historical_damage || ' in damages. Average monthly damage: $'
         || CAST(CAST(round(avg_monthly_damage) AS HUGEINT) AS VARCHAR) || '. Worst single event: $' || worst_case_event
         || '. Event diversity: ' || event_type_diversity || ' different hazard types. Recent 5-year trend: '
         || recent_5yr_events || ' events with $' || recent_5yr_damage || ' in damages. Current status: '
         || current_activity_level || ' reports in last 30 days, ' || current_severe_threats
         || ' severe threats. Risk classification: ' || preliminary_risk_classification || '. Volatility: '
         || volatility_category || '. Trend: ' || risk_trend AS risk_context,
       preliminary_risk_classification || ' risk zone with ' || volatility_category || ' and ' || risk_trend
         || '. Primary threats from '
         || array_to_string(list_filter(types, lambda x, i: list_position(types, x) = i), ', ') AS risk_summary,
       total_historical_damage, recent_5yr_damage, current_activity_level, preliminary_risk_classification
FROM t
