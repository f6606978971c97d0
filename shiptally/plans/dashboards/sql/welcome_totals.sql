SELECT (SELECT count(*) FROM vcs_pull_requests) AS pull_requests,
    (SELECT count(*) FROM tms_tasks) AS tasks,
    (SELECT count(*) FROM cicd_builds) AS builds,
    (SELECT count(*) FROM ims_incidents) AS incidents
