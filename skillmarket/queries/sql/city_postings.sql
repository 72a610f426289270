SELECT job_id, title, location FROM jobs WHERE location <> 'Deutschland'
