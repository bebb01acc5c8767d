-- needs: county_history_summary
-- The ten counties with the largest lifetime damage in each state.
SELECT * FROM (
  SELECT state,
         CAST(row_number() OVER (PARTITION BY state ORDER BY total_historical_damage DESC,
                                 total_historical_events DESC, county_name, county_fips) AS INTEGER) AS rank,
         county_fips, county_name, total_historical_damage, total_historical_events, worst_case_event
  FROM county_history_summary
) WHERE rank <= 10
