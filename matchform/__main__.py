from matchform.cli import main

raise SystemExit(main())
