-- uses: parsed_events
SELECT ci.event_id AS ci_event_id, cd.event_id AS cd_event_id, artifact_uri, ci.commit_uri,
    cd.deploy_parts[2] AS application, (cd.deploy_end_ms - ci.run_end_ms) / 60000 AS lead_minutes
FROM parsed_events ci JOIN parsed_events cd USING (artifact_uri)
WHERE ci.kind = 'CI' AND ci.artifact_parts IS NOT NULL
    AND cd.kind = 'CD' AND cd.deploy_status = 'Success' AND lower(cd.deploy_parts[3]) = 'prod'
    AND abs(epoch_us(ci.received_at) - epoch_us(cd.received_at)) <= 336 * 3600e6
